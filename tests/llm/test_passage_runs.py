"""Which runs of a text can be repeated at all, against a comparison of all pairs of runs as sets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from eventide.llm import passages, word_encoding
from eventide.llm.queries import tokenizer_path


def sets(words: np.ndarray) -> list[set[tuple[int, ...]]]:
    """The set of five-word shingles of each run of 50 words."""
    return [{tuple(words[j : j + 5]) for j in range(i, i + 46)} for i in range(len(words) - 49)]


@pytest.mark.parametrize("vocabulary", [2, 30, 5000])
def test_no_similar_run_is_left_out(vocabulary):
    rng, similar = np.random.default_rng(vocabulary), 0
    for _ in range(12):
        own = rng.integers(0, vocabulary, 70)
        other = own.copy()
        other[rng.integers(0, 70, rng.integers(0, 5))] = 9999  # exchanged words
        other = np.delete(other, rng.integers(0, 70, rng.integers(0, 2)))
        mine, theirs = (passages._shingles(w.astype(np.uint64)) for w in (own, other))
        runs = np.diff(passages.repeatable_runs(mine, np.zeros(len(mine), int), np.isin(mine, theirs)))
        for run, a in zip(runs, sets(own), strict=True):
            if any(len(a & b) >= 0.8 * len(a | b) for b in sets(other)):
                similar += 1
                assert run == 1
    assert similar


def test_a_shared_phrase_alone_is_no_repeatable_run():
    shared = np.arange(200) // 30 == 2  # 30 shingles in a text that has nothing else in common with others
    shingles = np.arange(200, dtype=np.uint64)
    assert passages.repeatable_runs(shingles, np.zeros(200, int), shared)[-1] == 0
    assert passages.repeatable_runs(shingles[:9], np.zeros(9, int), shared[:9]).tolist() == [0]


def test_similar_runs_have_an_exact_key_in_common():
    run = np.arange(100, 150, dtype=np.uint64)
    for at in range(50):
        for other in (np.insert(run, at, 7), np.delete(run, at), np.where(np.arange(50) == at, np.uint64(7), run), np.roll(run, at)):
            text = np.concatenate([np.arange(3, dtype=np.uint64), other, np.arange(10, 16, dtype=np.uint64)])
            assert np.isin(*(passages.exact_keys(np.append(np.uint64(1), x))[0] for x in (run, text))).any()


def test_copies_with_many_edits_have_no_exact_key_in_common():
    text = np.arange(100, 400, dtype=np.uint64)
    one, two = (np.where(np.arange(300) % 30 == i, np.uint64(i), text) for i in (3, 18))
    assert not np.isin(passages.exact_keys(one)[0], passages.exact_keys(two)[0]).any()
    assert len(passages.exact_keys(text[:44])[0]) == 0


def test_repeated_shingles_of_a_run_are_those_of_its_own_text():
    rng = np.random.default_rng(1)
    for size in (40, 120, 200):
        shingles, text = rng.integers(1, size, size).astype(np.uint64), np.sort(rng.integers(0, 3, size))
        want, known = np.zeros(size, int), {}
        for i, found in enumerate(passages.run_sets(shingles)):
            held = frozenset(shingles[i : i + 46].tolist())
            assert known.setdefault(held, found) == found
            if text[i] == text[i + 45]:
                want[i : i + 46] = np.maximum(want[i : i + 46], 46 - len(held))
        assert len(set(known.values())) == len(known)
        assert passages.most_repeated(shingles, text).tolist() == want.tolist()


def test_a_common_line_between_repeated_words_leads_to_few_meetings(spark, monkeypatch):
    line, met, compared = " ".join(f"line{i}" for i in range(12)), [], passages._compared

    def counted(meetings, *others):
        met.append(meetings.select("doc_id", "hub.doc_id").distinct().count())
        return compared(meetings, *others)

    monkeypatch.setattr(passages, "_compared", counted)
    rows = [(i, f"{line} " + f"word{i} " * 60) for i in range(40)]
    assert passages.find_repeats(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0
    assert sum(met) < 3 * len(rows)  # all pairs would be 780


def test_places_meet_the_earliest_one_of_their_key():
    rng = np.random.default_rng(3)
    keys, ids, at = rng.integers(0, 60, 300).astype(np.uint64) << np.uint64(16), rng.integers(1, 9, 300), rng.integers(0, 1 << 50, 300)
    sent = pa.concat_tables([passages.to_buckets(keys[part], ids[part], at[part], 4) for part in (slice(0, 100), slice(100, 300))])
    assert sent.nbytes < 300 * 24
    got = [row for n in range(4) for row in zip(*passages.with_earliest(sent.filter(pc.field("bucket") == n)).to_pydict().values())]
    places: dict[int, list[tuple[int, int]]] = {}
    for key, doc, place in zip((keys >> np.uint64(16)).tolist(), ids.tolist(), at.tolist()):
        places.setdefault(key, []).append((doc, place))
    assert sorted(got) == sorted((key, *p, *min(own)) for key, own in places.items() for p in own if len({doc for doc, _ in own}) > 1)


def test_encoders_do_not_stay_in_memory():
    word_encoding.word_encoder(tokenizer_path("word_bpe_49k.json"))
    passages.long_texts(pa.array(["a few words"], pa.large_string()))
    assert word_encoding.word_encoder.cache_info().currsize == 0
