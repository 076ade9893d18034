"""Growing dump files read in any ranges, and topics of made-up notes."""

import math
import random
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from tessera.ml import topics
from tessera.session import local_path, scratch_path
from tessera.sources.pagecount_follow import PagecountFollowReader, lines_in_range, start_follow
from tessera.streaming.common import run_to_end


@given(st.binary(max_size=60), st.lists(st.integers(0, 60), max_size=5), st.integers(1, 9))
def test_ranges_share_no_line_and_lose_none(data, cuts, size):
    data = data.replace(b"\x01", b"\n")
    cuts = sorted({0, len(data), *(min(c, len(data)) for c in cuts)})
    chunks = [data[i : i + size] for i in range(0, len(data), size)]
    found = [row for a, b in zip(cuts, cuts[1:]) for row in lines_in_range(iter(chunks), a, b)]
    assert found == list(enumerate(data.split(b"\n")[:-1], 1))


def test_restarts_neither_lose_nor_repeat_lines(spark):
    import os

    out = scratch_path(spark, "test-follow")
    folder = local_path(out) + "/files"
    os.makedirs(folder)
    text = {h: "".join(f"en P{i} {i} {h}\n" if i % 5 else "bad\n" for i in range(1, 40)) for h in range(6)}
    for share in (0.3, 0.35, 1.0):
        for h, own in text.items():
            if h <= 6 * share:
                with open(f"{folder}/pagecounts-20240301-0{h}0000.gz", "w") as file:
                    file.write(own[: int(len(own) * share)])
        run_to_end(start_follow(spark, folder, f"{out}/lines", f"{out}/checkpoint"))
    found = [(r["hour"].hour, r["line_pos"], r["views"]) for r in spark.read.parquet(f"{out}/lines").collect()]
    assert sorted(found) == [(h, i, i) for h in range(6) for i in range(1, 40) if i % 5]


def test_settled_files_leave_the_offsets(tmp_path):
    for h in range(5):
        (tmp_path / f"pagecounts-20240301-0{h}0000.gz").write_text("en A 1 1\n" * h)
    reader = PagecountFollowReader({"path": str(tmp_path), "open_files": "2"})
    end = reader.latestOffset()
    assert end["through"].endswith("020000.gz") and len(end["open"]) == 2
    assert [(p.start, p.end) for p in reader.partitions(reader.initialOffset(), end)] == [(0, 9 * h) for h in range(1, 5)]
    assert reader.partitions(end, reader.latestOffset()) == []


def test_topics_beat_word_frequencies_on_new_notes(spark):
    draw = random.Random(4)
    themes = [[f"{theme}{i}" for i in range(15)] for theme in ("sea", "hill", "town")]
    notes = [(i, draw.choices(themes[i % 3], k=40) + draw.choices(sum(themes, []), k=4)) for i in range(150)]
    table = spark.createDataFrame(notes, "note_id long, words array<string>")
    model = topics.fit_topics(table.filter("note_id < 120"), topics=3)
    shares = model.shares(table).collect()
    total = Counter()
    for r in shares:
        total[r["note_id"]] += r["share"]
    assert len(total) == 150 and all(abs(x - 1) < 1e-6 for x in total.values())
    best = {i: max((r for r in shares if r["note_id"] == i), key=lambda r: r["share"]) for i in range(120, 150)}
    assert all(sum(w in themes[i % 3] for w in r["words"]) >= 7 for i, r in best.items())
    counts = Counter(w for _, words in notes[:120] for w in words)
    new = [w for _, words in notes[120:] for w in words]
    plain = -sum(math.log(counts[w] / counts.total()) for w in new) / len(new)
    assert model.log_loss(table.filter("note_id >= 120")) < plain


def test_notes_become_bare_words(spark):
    lines = spark.createDataFrame([(1, "Sea, sea!"), (1, None), (2, " .. "), (1, "山门")], "note_id long, line string")
    assert [(r["note_id"], sorted(r["words"])) for r in topics.note_words(lines).collect()] == [(1, ["sea", "sea", "山门"])]
