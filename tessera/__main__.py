from tessera.jobs import main

main()
