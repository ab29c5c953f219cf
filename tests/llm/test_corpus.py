"""Corpus operators against brute force, exact round trips and held-out accuracy. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fieldbook.llm import archive, language, mixing, neardup, nearest, packing, privacy, quality, repeats, tokens, webarchive
from fieldbook.llm.components import components
from fieldbook.session import work_folder

COLUMNS = "doc_id long, text string, lang string, source string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies, near copies, shared passages, a long text, nulls, and a repeated row."""
    base, passage = sentence(1, 120), sentence(2, 60)
    texts = [base, base, base.replace(base.split()[60], "other"), base.upper(), sentence(3, 90) + " " + passage + " " + sentence(4, 30)]
    texts += [passage + "\n" + sentence(5, 40), None, "", " \t\n", "one two", "One  TWO", sentence(6, 9000), "é" * 300, "ab " * 200]
    texts += [sentence(s, 40) for s in range(20, 30)]
    found = [(i, t, "en", [None, "a", "b", "c"][i % 4]) for i, t in enumerate(texts)]
    return [*found, found[4], (None, base, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).withColumn("score", F.lit(1)).repartition(3)


def ids(path: str, text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_parts_encode_like_whole_texts(rows, name):
    path = tokens.tokenizer_file(name)
    odd = ["a  b\n\n c\xa0 d 　e'll don't ", "é ́x ΑΣ Σ", "漢字 かな", "a\x1cb", "<|endoftext|>", "hello <|endoftext|> world", "a<|startoftext|><|endoftext|>b <|endoftext", "\r\n\r\n ###"]
    odd += ["İ! xİ, y", "“a”, b≠c", "it's_a1,b2;  'll...", "é, é"]
    texts = [*odd, *(r[1] for r in rows)]
    for text, found in zip(texts, tokens.encoder(path).encode_all(texts), strict=True):
        assert np.frombuffer(found, "<u4").tolist() == ids(path, text)


def test_archive_round_trip(spark, documents, rows):
    path, folder = tokens.tokenizer_file("word_bpe_49k.json"), work_folder(spark, "test-archive")
    index = archive.write_archive(spark, documents, folder, path, end_id=2, length=64)
    found = archive.read_documents(index, folder).orderBy("start").collect()
    start = 0
    for got, row in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        want = np.array([*ids(path, row[1]), 2], "<u4")
        assert tuple(got) == (row[0], start, len(want), zlib.crc32(want.tobytes()))
        start += len(want)
    sequences, masks = archive.open_sequences(folder, index.first()["file"])
    assert all(x.shape[1] == 64 for x in sequences) and sum(map(len, sequences)) == len(masks)
    empty = work_folder(spark, "test-archive")
    assert archive.read_documents(archive.write_archive(spark, documents.limit(0), empty, path, 2), empty).count() == 0


def test_table_keys_are_made_of_repeated_band_values_only(spark):
    side = neardup.SIDE
    bands = {1: range(2 * side), 2: [0, *range(101, 100 + side), side, *range(201, 200 + side)], 3: range(300, 300 + 2 * side)}
    classes = spark.createDataFrame([(c, list(values)) for c, values in bands.items()], "class long, bands array<long>")
    found = neardup.table_keys(neardup.repeated_bands(classes)).collect()
    assert sorted(r["class"] for r in found) == [1, 2] and len({r.table_key for r in found}) == 1


def test_packing_holds_every_token_once(spark, documents, rows):
    path = tokens.tokenizer_file("byte_bpe_50k.json")
    found = packing.pack_documents(spark, documents, path, capacity=256).toPandas()
    assert found["length"].sum() == sum(len(ids(path, r[1])) + 1 for r in rows)
    placed = found.sort_values(["sequence_id", "offset"])
    before = placed.groupby("sequence_id")["length"].cumsum() - placed["length"]
    assert (before == placed["offset"]).all() and placed.groupby("sequence_id")["length"].sum().max() <= 256
    assert packing.pack_documents(spark, documents.limit(0), path).count() == 0


def test_sequence_plan_is_near_the_bound():
    rng = np.random.default_rng(0)
    lengths = np.minimum(1024, rng.lognormal(5.5, 1, 50_000).astype(int) + 1)
    counts = {int(a): int(b) for a, b in zip(*np.unique(lengths, return_counts=True))}
    plan = packing.plan_sequences(counts, 1024)
    held = {}
    for filling, times in plan:
        assert sum(filling) <= 1024
        for length in filling:
            held[length] = held.get(length, 0) + times
    assert held == counts and sum(times for _, times in plan) <= 1.005 * lengths.sum() / 1024 + 1


def test_sequence_plan_finds_mixed_fillings():
    # Best fit alone puts equal lengths together and needs 35 and 3500 sequences.
    for n in (30, 3000):
        plan = packing.plan_sequences({4: n, 3: 2 * n}, 10)
        assert sum(times for _, times in plan) == n


def test_linear_program_places_most_pieces():
    rng = np.random.default_rng(1)
    lengths = np.minimum(1023, rng.lognormal(5.5, 1, 50_000).astype(int) + 1)
    counts = {int(a): int(b) for a, b in zip(*np.unique(lengths, return_counts=True))}
    cover = packing.fractional_cover(counts, 1024, 0.0005)
    assert sum(int(amount) * len(filling) for filling, amount in cover.items()) > 0.9 * len(lengths)


def test_sequence_plan_needs_few_rounds_where_one_length_is_frequent(monkeypatch):
    rng = np.random.default_rng(7)
    lengths = np.concatenate([rng.gamma(4, 90, 12_000).astype(int) % 1023 + 1, np.full(4000, 330)])
    rounds, knapsack = [], packing.best_values
    monkeypatch.setattr(packing, "best_values", lambda *args: rounds.append(1) or knapsack(*args))
    plan = packing.plan_sequences({int(a): int(b) for a, b in zip(*np.unique(lengths, return_counts=True))}, 1024)
    assert len(rounds) <= 100 and sum(times for _, times in plan) <= 1.01 * lengths.sum() / 1024


def test_mix_meets_targets(spark):
    rng = random.Random(0)
    rows = [(i, rng.choice([None, "a", "b", "tiny"] + ["big"] * 6), rng.randint(0, 40)) for i in range(4000)]
    found = mixing.draw_copies(spark, spark.createDataFrame(rows, "doc_id long, source string, size long")).toPandas()
    assert len(found) == len(rows) and found.copies.max() <= 3
    for _, group in found.groupby("source", dropna=False):
        assert abs((group["size"] * group.copies).sum() - group.target.iloc[0]) <= 2 * 40
    targets = found.drop_duplicates("source").target
    assert targets.sum() == pytest.approx(found["size"].sum())


def test_mixed_and_distinct_rows_keep_clashing_columns(spark, documents):
    clashing = documents.withColumns({name: F.lit(1) for name in ("_key", "key", "Copies", "copy", "row", "_row", "_language", "Sure")})
    for found in (mixing.mix_documents(spark, clashing), neardup.drop_near_duplicates(spark, clashing), corpus_pipeline.keep_known_languages(spark, clashing, "")):
        assert found.columns == clashing.columns and not found.isEmpty()


def test_copies_of_a_text_are_learned_once(spark):
    rows = [(f"some text {i}", "en") for i in range(50)] * 2 + [("ein anderer text", "de")] * 5000
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), most_rows=100)
    assert model.predict("some other text")[0] == "en" and model.predict("ein text")[0] == "de"


def test_mixed_rows_keep_their_columns(spark, documents):
    mixed = mixing.mix_documents(spark, documents)
    assert mixed.columns == documents.columns and mixed.count() > 0
    assert mixing.mix_documents(spark, documents.limit(0)).count() == 0


def test_language_held_out_accuracy(spark, sf001):
    found = language.document_languages(spark, sf001).where("held_out")
    labels = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right = found.join(labels, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_texts_without_letters_have_no_language(spark, documents):
    found = language.identify(documents, language.train(documents)).where("lang_pred = 'und'")
    assert {r["doc_id"] for r in found.collect()} == {6, 7, 8}


def test_pipeline_keeps_texts_without_any_labels(spark, documents):
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    found = corpus_pipeline.keep_known_languages(spark, unlabelled, "")
    assert found.columns == documents.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, unlabelled.where("doc_id is null or doc_id not in (6, 7, 8)").collect()))


def test_surrogates_are_consistent_and_distinct(spark):
    # Personal data made up for this test.
    texts = ["Mr. John Smith, a.b7@x.org and +1 (487) 555-7209", "Mr Smith, a.b8@x.org; 4929348385146306 10.20.30.40", "a.b7@x.org 8066356210390011", None, "x"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r["text"] for r in privacy.replace_entities(spark, table, "k").orderBy("doc_id").collect()]
    assert found[3:] == [None, "x"] and "8066356210390011" in found[2]
    assert not any(x in " ".join(found[:3]) for x in ("Smith", "a.b7@", "a.b8@", "555-7209", "4929348385146306", "10.20.30.40"))
    mails = [re.findall(r"\S+@[\w.]+\w", t)[0] for t in found[:3]]
    assert mails[0] == mails[2] != mails[1]
    assert found[0].split(",")[0].split()[-1] == found[1].split(",")[0].split()[-1]


def test_phone_and_card_formats(spark):
    # Numbers made up for this test, and card numbers that payment firms publish for tests.
    private = ["(415) 555-0132", "415-555-0132", "1-415-555-0132", "+33 1 23 45 67 89", "+61 2 9374 4000", "01 23 45 67 89", "020 7946 0958", "(030) 123456"]
    private += ["378282246310005", "3782 822463 10005", "3530111333300000", "30569309025904", "6011 1111 1111 1117", "4222222222222"]
    clean = ["2024-01-15", "1,234,567", "978-3-16-148410-0", "200 300 4000", "378282246310006", "8066 0356 2103 9001", "1990-1995", "(2019) 2020-2021", "3.14159265", "01-02-2024"]
    table = spark.createDataFrame([(i, f"No {x}, or so") for i, x in enumerate(private + clean)], "doc_id long, text string")
    found = [r["text"] for r in privacy.replace_entities(spark, table, "k").orderBy("doc_id").collect()]
    shape = [re.sub(r"\d", "0", t) for t in found]
    assert shape == [re.sub(r"\d", "0", f"No {x}, or so") for x in private + clean]
    assert [x for x, t in zip(private, found) if x in t] == []
    assert found[len(private) :] == [f"No {x}, or so" for x in clean]


def replaced(spark, texts: list[str]) -> list[str]:
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in privacy.replace_entities(spark, table, "k").orderBy("doc_id").collect()]


def test_surrogates_are_found_where_few_are_possible(spark):
    # Made-up addresses without a letter or digit, and all of one short form.
    mails = ["-@-.com", *(f"{a}@{b}.com" for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz")]
    found = replaced(spark, mails)
    assert len(set(found)) == len(mails) and not set(found) & set(mails)
    assert all(re.fullmatch(r"[^@ ]+@[^@ ]+\.com", x) for x in found)


def test_later_mentions_of_a_person_are_replaced(spark):
    # Made-up people.
    texts = ["Mr John Smith called. Smith said John Smith was late, and Smithson too.", "Dr Smith's car", "Mrs. Ann O'Neil-Day: O'Neil-Day!", "Smith and Ann are plain words here"]
    found = replaced(spark, texts)
    first, last = re.match(r"Mr (\S+) (\S+) called", found[0]).groups()
    assert found[0] == f"Mr {first} {last} called. {last} said {first} {last} was late, and Smithson too." and last != "Smith"
    assert found[1] == f"Dr {last}'s car" and found[3] == texts[3]
    assert re.fullmatch(r"Mrs\. \w+ (\w+): \1!", found[2])


def test_more_people_than_short_surnames_stay_distinct(spark):
    # Made-up surnames: more than a script has four-part surrogates for.
    names = ["".join(x) for x in product("БВГДЖЗКЛМН", "аеиоу", "бвгджзклмн", "аеиоу", "бвгджзклмн")]
    found = replaced(spark, [f"Господин {x}" for x in names])
    assert len(set(found)) == len(names) == 25_000 and not {x.split()[1] for x in found} & set(names)


def test_account_and_person_numbers(spark):
    # Example numbers that banks publish, and made-up ones; the last three are no such numbers.
    texts = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "SSN 123-45-6789", "DE88 3704 0044 0532 0130 00", "000-12-3456", "1123-45-6789"]
    found = replaced(spark, texts)
    assert found[3:] == texts[3:] and not set(found[:3]) & set(texts)
    for new, old in zip(found[:2], texts):
        plain = new.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
        assert re.sub(r"\d", "0", new)[:4] == re.sub(r"\d", "0", old)[:4] and len(new) == len(old)


def test_surrogates_keep_clashing_columns_and_rows(spark):
    # Personal data made up for this test; the other columns have names that the operator uses itself.
    rows = [(1, "to a.b7@x.org", "k1", 5, None), (1, "to a.b7@x.org", "k1", 5, None), (None, "", None, None, None), (2, "a.b7@x.org", "k2", 6, "n")]
    table = spark.createDataFrame(rows, "doc_id long, text string, key string, row int, found string")
    found = privacy.replace_entities(spark, table, "k")
    assert found.columns == table.columns
    assert sorted(map(str, (tuple(r)[2:] for r in found.collect()))) == sorted(str(r[2:]) for r in rows)
    mails = {r["text"].removeprefix("to ") for r in found.where("doc_id is not null").collect()}
    assert len(mails) == 1 and "a.b7@x.org" not in mails
    assert privacy.replace_entities(spark, table.limit(0), "k").count() == 0


def test_web_archive_round_trip(spark):
    # The payload imitates the start of a record on purpose.
    trap = "x WARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n" * 50
    pages = [(1, None, trap), (2, "http://x/é q", ""), (None, "u", None), (3, "u", trap), (4, "v", "short"), (5, "v", "short")]
    folder = work_folder(spark, "test-warc")
    files = webarchive.write_pages(spark, spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    found = {r["page_id"]: r for r in webarchive.read_pages(files, folder).collect()}
    assert len(found) == 6 and found[1]["refers_to"] == 3 and found[1]["payload_bytes"] == len(trap)
    assert found[3]["html"] == trap and found[2]["url"] == "http://x/é q" and found[5]["record_type"] == "response"
    assert {r["payload_digest"] for r in found.values()} == {hashlib.sha1((p[2] or "").encode()).hexdigest() for p in pages}


def exact_components(texts: dict[int, str | None], size: int) -> dict[int, int]:
    def shingles(text):
        words = WORDS.findall((text or "").lower())
        return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets, name = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for a in texts:
        for b in texts:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and name[a] != name[b]:
                low, high = sorted((name[a], name[b]))
                name = {i: low if n == high else n for i, n in name.items()}
    return name


def test_near_duplicates_match_all_pairs(spark, rows):
    rng, base = random.Random(5), sentence(7, 100).split()
    texts = {r[0]: r[1] for r in rows if r[0] is not None}
    for i in range(100, 160):  # a group whose members are partly linked through others only
        words = list(base)
        for at in rng.sample(range(100), rng.randint(0, 5)):
            words[at] = f"w{rng.randint(0, 9)}"
        texts[i] = " ".join(words)
    found = neardup.group_near_duplicates(spark, spark.createDataFrame(list(texts.items()), "doc_id long, text string"), size=4)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == exact_components(texts, 4)


def test_one_of_each_group_stays(spark, documents):
    kept = neardup.drop_near_duplicates(spark, documents)
    assert kept.columns == documents.columns
    texts = [r["text"] for r in kept.collect()]
    assert sum(t is not None and t.lower().startswith(sentence(1, 5)) for t in texts) == 1 and None in texts


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90)]
    found = dict(components(spark, spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {100: 90, 90: 90}


@pytest.mark.parametrize("most", [1, 1000])
def test_repeats_match_brute_force(spark, documents, rows, most, monkeypatch):
    monkeypatch.setattr(repeats, "MOST_CONTEXTS", most)
    places: dict[bytes, int] = {}
    texts = [(r[1] or "").encode() for r in rows]
    for text in texts:
        for i in range(len(text) - 199):
            places[text[i : i + 200]] = places.get(text[i : i + 200], 0) + 1
    want = []
    for row, text in zip(rows, texts):
        covered = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if places[text[i : i + 200]] > 1:
                covered[i : i + 200] = True
        want.append((row[0], bytes(np.frombuffer(text, np.uint8)[~covered])))
    found = [(r["doc_id"], bytes(r["kept"])) for r in repeats.cleaned(spark, documents).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_repeats_are_sought_in_parts_of_bounded_size(spark):
    texts = [sentence(seed % 900, 300) for seed in range(1000)]  # the last hundred are copies
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    folder = f"{work_folder(spark, 'parts')}/texts"
    parts = repeats.written_parts(spark, documents, folder, 100_000)
    assert {pq.ParquetFile(f"{folder}/{file}").metadata.row_group(group).column(1).compression for file, group in parts} == {"ZSTD"}
    held = [list(repeats.texts(folder, *part)) for part in parts]
    assert len({file for file, _ in parts}) == 1
    assert max(sum(len(text) for _, text in part) for part in held) < sum(map(len, texts)) / 3
    assert sorted(row for part in held for row in part) == [(i, text.encode()) for i, text in enumerate(texts)]
    found = repeats.without_repeats(spark, documents, lambda text, removed: (removed.ravel().tolist(),), "removed array<long>", part_bytes=100_000)
    assert {r.doc_id: r.removed for r in found.collect()} == {
        i: [0, len(text)] if i < 100 or i >= 900 else [] for i, text in enumerate(texts)
    }


def test_suffix_order_sorts():
    rng = random.Random(1)
    for _ in range(100):
        strings = [bytes(rng.choices(b"ab", k=rng.randint(0, 60))) for _ in range(rng.randint(1, 60))]
        assert [strings[i] for i in repeats.suffix_order(strings)] == sorted(strings)


def base_statistics(text: str | None) -> tuple:
    words = WORDS.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)} if len(words) < 1000 else set()
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_quality_statistics_match_brute_force(spark, documents, rows):
    trusted = spark.createDataFrame([(4,)], "doc_id long")
    found = quality.judge(documents, trusted).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(((r[0], *base_statistics(r[1])) for r in rows), key=str)


def test_quality_tells_junk_from_clean_documents_it_never_saw(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    trusted = quality.trusted_ids(labels).where("doc_id % 2 = 0")
    found = quality.judge(spark.read.parquet(f"{sf01}/documents.parquet"), trusted).where("not base_failed").join(labels, "doc_id")
    junk, clean = found.where("quality = 0"), found.where("quality = 1 and toxic = 0 and doc_id % 2 = 1")
    kept = F.avg(F.col("kept").cast("int"))
    assert junk.agg(kept).first()[0] < 0.02 and clean.agg(kept).first()[0] > 0.99


def test_quality_buckets_grow_with_the_corpus():
    assert quality.bucket_count(10**13) >= 8 * quality.bucket_count(10**10) > 8 * quality.bucket_count(10**6)
    assert quality.bucket_count(10**14) * 4 < 1 << 29


@pytest.mark.parametrize("most", [0, 1 << 23])
def test_quality_score_matches_brute_force(spark, documents, rows, most, monkeypatch):
    monkeypatch.setattr(quality, "MOST_SENT", most)
    table = quality.with_codes(documents).select("doc_id", F.transform(F.concat("codes", "pairs"), lambda c: c.bitwiseAND((1 << 16) - 1)).alias("x"))
    found = [(r["doc_id"], r["x"]) for r in table.collect()]
    n, good = (Counter(b for i, x in found for b in x if every or i in (4, 11)) for every in (True, False))
    share = good.total() / n.total()
    ratio = {b: np.log((good[b] + 2) / (n[b] * share + 2)) for b in n}
    want = sorted((str(i), round(float(np.mean([ratio[b] for b in x])) if x else 0.0, 5)) for i, x in found)
    trusted = spark.createDataFrame([(4,), (11,)], "doc_id long")
    got = sorted((str(r["doc_id"]), round(r["score"], 5)) for r in quality.judge(documents, trusted).collect())
    assert all(a[0] == b[0] and abs(a[1] - b[1]) < 1e-4 for a, b in zip(got, want, strict=True))


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [[float(x) for x in v] for v in rng.normal(size=(300, 40))] + [[1.0] * 40] * 8
    rows = [*enumerate(vectors), (1000, None), (1050, [float("nan")] * 40), (1100, [None] * 40), (None, vectors[0]), (1150, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    found = nearest.top_matches(spark, table, table.where("vec_id % 50 = 0")).collect()
    whole = np.floor(np.array(vectors) * 256).astype(int)
    want = []
    for q in range(0, len(vectors), 50):
        scores = sorted((-int(whole[q] @ whole[i]), i) for i in range(len(vectors)) if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, found)) == want
