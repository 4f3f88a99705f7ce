"""Operators on document texts against plain restatements. All texts are made up for these tests."""

import hashlib
import random
import re
from array import array

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from bytemeter.llm import (
    bpe,
    edit_counts,
    line_cleaning,
    mixing,
    personal_data,
    repeated_passages,
    sharding,
    similar_documents,
    suffix_array,
    toxicity,
)

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, rows int, spans string, id int"
WORDS = "alpha beta gamma delta stone river cloud mountain paper window".split()


def sentence(rng, n):
    return " ".join(rng.choices(WORDS, k=n)) + "."


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    long = sentence(rng, 3000)
    passage = sentence(rng, 60)
    plain = [sentence(rng, 80) + "\n" + sentence(rng, 30) for _ in range(12)]
    return [None, "", " \n\t", "one", "one", long, long, long + " end", "é漢😀" * 90, "aaaa" * 120, *plain,
            plain[0] + " tail", sentence(rng, 20) + passage, passage + sentence(rng, 25),
            "write to ann@example.com or +1 (202) 555-0100, host 10.0.0.255 not 10.0.0.256", "4111 1111 1111 1111 4111 1111 1111 1112"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, None, None if i % 7 == 0 else f"s{i % 3}", 0, "x", 1, "y", 2) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def codec():
    return bpe.load_codec(bpe.vocabulary_path())


def rows_of(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_bpe_equals_the_vocabularys_own_library(codec):
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=codec.pieces.transducer.ranks, special_tokens={})
    rng = random.Random(1)
    parts = [" ", "  ", "\n", "\x1c", "\x85", "'", "'re", "r", "e", "the", "ation", "é", "漢", "😀", "12", "==", "　"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        packed = codec.encode(text)
        assert list(array("I", packed)) == own.encode_ordinary(text)
        assert codec.decode(packed) == text


def test_bpe_with_few_states_kept(codec, monkeypatch):
    # States are forgotten in the middle of long pre-tokens.
    monkeypatch.setattr(bpe, "MOST_STATES", 40)
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=codec.pieces.transducer.ranks, special_tokens={})
    rng = random.Random(8)
    for _ in range(200):
        text = "".join(rng.choices("abcdefetaoinsé漢", k=rng.randint(100, 400)))
        assert list(array("I", codec.encode(text))) == own.encode_ordinary(text)
    assert len(codec.pieces.transducer.kept) <= 40


def test_a_full_table_of_states_stays_until_it_misses_many(codec, monkeypatch):
    monkeypatch.setattr(bpe, "MOST_STATES", 40)
    transducer, rng = bpe.Transducer(codec.pieces.transducer.ranks), random.Random(5)
    first, words = transducer.start, ["".join(rng.choices("etaoinsh", k=9)).encode() for _ in range(300)]
    found = [transducer.encode(word) for word in words * 2]
    assert transducer.start is first and len(transducer.kept) == 40
    monkeypatch.setattr(bpe, "MOST_MISSES", 100)
    assert [transducer.encode(word) for word in words * 2] == found
    assert transducer.start is not first and len(transducer.kept) <= 40


def test_both_split_patterns_agree():
    characters = [chr(i) for i in range(1 << 16)]
    random.Random(6).shuffle(characters)
    texts = ["".join(characters), " ".join(characters), "".join(f"a{c} {c}1 {c}{c}b" for c in characters),
             "it's we'll they'Re I'd'd 'tis x'  \n y \u2028\u00a0z 've 's1 \t"]
    for text in texts:
        assert bpe.split(text) == bpe.SPLIT.findall(text)
        assert bpe.split(text + "\U0001d400a \U0001f600") == bpe.SPLIT.findall(text + "\U0001d400a \U0001f600")


def test_bpe_of_documents(docs, texts):
    found = rows_of(bpe.encode_documents(docs, bpe.vocabulary_path()).withColumn("back", bpe.decoded(F.col("ids"), bpe.vocabulary_path())))
    assert [found[i]["back"] for i in range(len(texts))] == [text or "" for text in texts]


def test_token_tree_follows_edits(codec):
    rng = random.Random(2)
    parts = [" ", "  ", "\n", "a", "'", "'re", "r", "e", "1", "!", "é", "the "]
    for _ in range(1500):
        text = "".join(rng.choices(parts, k=rng.randint(0, 30)))
        tree = edit_counts.TokenTree(text, codec)
        for _ in range(3):
            start = rng.randint(0, len(text))
            end, new = rng.randint(start, len(text)), "".join(rng.choices(parts, k=2))
            text = text[:start] + new + text[end:]
            tree.edit(start, end, new)
            assert "".join(tree.pieces) == text and tree.tokens == len(codec.encode(text)) // 4


def test_suffix_array_and_common_prefixes():
    rng = random.Random(3)
    for _ in range(1500):
        text = bytes(rng.choices(range(rng.randint(1, 4)), k=rng.randint(0, 40)))
        order = suffix_array.suffix_array(np.frombuffer(text, dtype=np.uint8))
        assert order == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_passages(docs, texts):
    window, places = 200, {}
    data = [(text or "").encode() for text in texts]
    for i, text in enumerate(data):
        for start in range(len(text) - window + 1):
            places.setdefault(text[start:start + window], []).append((i, start))
    gone = [set() for _ in data]
    for found in places.values():
        if len(found) > 1:
            for i, start in found:
                gone[i].update(range(start, start + window))
    result = rows_of(repeated_passages.remove_repeats(docs))
    for i, text in enumerate(data):
        assert bytes(result[i]["kept"]) == bytes(b for at, b in enumerate(text) if at not in gone[i])
        assert result[i]["n_spans"] == sum(at - 1 not in gone[i] for at in gone[i])


def test_windows_around_a_wide_anchor_are_counted_one_by_one(docs, monkeypatch):
    expected = {i: bytes(row["kept"]) for i, row in rows_of(repeated_passages.remove_repeats(docs)).items()}
    monkeypatch.setattr(repeated_passages, "MOST_PIECES", 1)
    assert {i: bytes(row["kept"]) for i, row in rows_of(repeated_passages.remove_repeats(docs)).items()} == expected


def test_similar_documents(docs, texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = min(group[a], group[b])
    found = rows_of(similar_documents.similar_documents(docs, width=4, percent=85))
    assert [found[i]["component_id"] for i in range(len(sets))] == group
    assert [found[i]["n_shingles"] for i in range(len(sets))] == [len(x) for x in sets]


def test_similar_variants_of_one_text(spark):
    """Copies with more and more changes: many are similar to some other copy but not to the original."""
    rng = random.Random(8)
    texts = [[f"w{i}" for i in range(150)]]
    for _ in range(160):
        words = list(rng.choice(texts[-40:]) if rng.random() < 0.5 else texts[0])
        for place in rng.sample(range(len(words)), rng.randint(1, 6)):
            words[place] = rng.choice(["x", "y", words[place] + "s"])
        texts.append(words)
    sets = [{tuple(words[i:i + 4]) for i in range(len(words) - 3)} for words in texts]
    group = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b in range(a):
            if group[a] != group[b] and 100 * len(x & sets[b]) >= 85 * len(x | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    found = rows_of(similar_documents.similar_documents(docs, width=4, percent=85))
    assert [found[i]["component_id"] for i in range(len(sets))] == group
    assert 3 < len(set(group)) < 150


def test_personal_data(docs, texts):
    found = rows_of(personal_data.find_personal_data(docs, None).withColumn("out", personal_data.redacted(F.col("text"), F.col("spans"))))
    assert found[len(texts) - 2]["out"] == "write to <EMAIL> or <PHONE>, host <IP> not 10.0.0.256"
    assert found[len(texts) - 1]["out"] == texts[-1]    # 32 digits in one run are no card


def test_learned_spans_find_numbers_without_their_plus(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        phone = f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
        rows.append((i, f"stone {phone} river" if i % 2 else f"stone {rng.randint(10**8, 10**12)} river"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = personal_data.fit_spans(docs)
    new = spark.createDataFrame([(1, "stone 1 (415) 555-2671 river"), (2, "stone 123456789012 river")], "doc_id long, text string")
    found = rows_of(personal_data.find_personal_data(new, model))
    assert len(found[1]["spans"]) == 1 and not found[2]["spans"]


def test_learned_spans_in_a_corpus_that_often_lacks_the_plus(spark):
    rng = random.Random(6)
    rows, lacking = [], set()
    for i in range(1200):
        phone = f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
        other = rng.choice([str(rng.randint(10**8, 10**15)), f"{rng.randint(1990, 2030)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)}"])
        start = ("+1 ", "+1 ", "1 " if i % 4 else "")[i % 3]
        if i % 3 == 2:
            lacking.add(2 * i)
        rows += [(2 * i, f"stone {start}{phone} river"), (2 * i + 1, f"stone {other} river")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.find_personal_data(docs, personal_data.fit_spans(docs))
    added = rows_of(found.where("size(spans) > size(base)").withColumn("out", personal_data.redacted(F.col("text"), F.col("spans"))))
    assert set(added) == lacking
    assert {row["out"] for row in added.values()} == {"stone <PHONE> river"}


def test_line_cleaning(spark):
    rng = random.Random(6)
    good = "\n".join(" ".join(f"word{rng.randint(0, 10**6)}" for _ in range(20)) + "." for _ in range(5))
    menu = "\n".join(" | ".join(f"item{rng.randint(0, 10**6)}" for _ in range(20)) for _ in range(9))
    docs = spark.createDataFrame([(1, good), (2, good + "\n" + menu), (3, None), (4, "a b c a b c"), (5, good + "\nSign in")], "doc_id long, text string")
    found = rows_of(line_cleaning.clean_lines(docs))
    assert [found[i]["kept"] for i in range(1, 6)] == [True, False, False, False, True]
    assert found[2]["text"] == good and found[5]["text"] == good
    assert found[4]["n_repeat_words"] == 6


def test_repeats_around_a_window_with_nearly_the_same_hash(spark):
    x, y = "w5829672", "w980953"    # followed by "a b", their hashes share the lower 40 bits
    docs = spark.createDataFrame([(1, f"{x} a b {y} a b {x} a b"), (2, f"{x} a b {y} a b")], "doc_id long, text string")
    found = rows_of(line_cleaning.clean_lines(docs))
    assert [found[i]["n_repeat_words"] for i in (1, 2)] == [6, 0]


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(7)
    rows = []
    for i in range(900):
        toxic = int(i % 5 == 0)
        text = sentence(rng, 40) + " vermin" * (toxic * rng.randint(1, 8)) + " " + sentence(rng, 10)
        rows.append((i, text, toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, truth int")
    model = toxicity.fit_severity(docs, docs.where("doc_id < 600").select("doc_id", F.col("truth").alias("toxic")))
    found = docs.where("doc_id >= 600").select("truth", toxicity.graded(F.col("text"), model).alias("g")).select("truth", "g.*").collect()
    assert all(row["toxic"] == bool(row["truth"]) for row in found)
    assert np.all(np.diff(model.thresholds) > 0)


def test_sharding(docs, texts):
    found = sharding.pack_documents(docs, 3).toPandas()
    assert len(found) == len(texts)
    assert found.groupby("shard")["slot"].apply(lambda x: sorted(x) == list(range(len(x)))).all()
    assert found["size"].tolist() == [len((texts[i] or "").encode()) + 8 for i in found["doc_id"]]


def test_shards_are_even_in_bytes(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    found = sharding.pack_documents(docs, 24).toPandas()
    full = found.groupby("shard")["size"].sum()
    assert len(found) == docs.count() and len(full) == 24 and full.max() <= 1.05 * full.min()
    groups = found.groupby(["text_crc32", "size"])["shard"].nunique()
    assert (groups == 1).all()    # no group of equal texts here is larger than a shard


def test_exchanges_between_shards():
    sizes = np.array([0.5, 0.3, 0.2, 0.4, 0.1])
    even = sharding.even_out(sizes, np.array([0, 0, 0, 0, 1]), 2)
    assert np.allclose(np.bincount(even, sizes, 2), [0.75, 0.75], atol=0.051)
    assert sharding.even_out(np.array([2.0]), np.array([1]), 2).tolist() == [1]
    assert len(sharding.even_out(np.array([]), np.array([], dtype=int), 2)) == 0


def test_mixing(spark):
    rng = random.Random(8)
    rows = [(i, sentence(rng, rng.randint(0, 60)), None if i % 4 == 3 else f"s{i % 4}") for i in range(1200)]
    found = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert found["copies"].between(0, 2).all()
    taken = (found["copies"] * found["size"]).groupby(found["source"].fillna("")).sum()
    target = found["target"].groupby(found["source"].fillna("")).first()
    assert (abs(taken / target - 1) < 0.01).all()


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (sharding.pack_documents(none, 3), mixing.mix_documents(none), similar_documents.similar_documents(none),
                   repeated_passages.remove_repeats(none), line_cleaning.clean_lines(none),
                   personal_data.find_personal_data(none, personal_data.fit_spans(none))):
        assert result.count() == 0
    assert toxicity.fit_severity(none, labels).words == {}


def test_ids_are_packed_as_32_bit_numbers(codec):
    assert hashlib.sha256(codec.encode("")).hexdigest() == hashlib.sha256(b"").hexdigest()
    assert len(codec.encode("a")) == 4


def test_very_long_matches(spark):
    # Made-up texts: endless digits, an address with very many labels, a spaced number.
    texts = ["7" * 1_000_000, "ann@" + "a." * 100_000 + "com", "1 " * 100_000 + "x", "+1" + " 2" * 100_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("found", personal_data.base_spans(F.col("text")))
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.found] for r in rows.collect()}
    assert spans == {0: [], 1: [(0, 0, len(texts[1]))], 2: [], 3: []}
