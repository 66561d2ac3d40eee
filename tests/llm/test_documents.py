"""Document jobs against brute-force versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedforge.llm import exact, language, mixing, packing, simhash
from feedforge.llm.components import connected_components
from feedforge.llm.staging import without_ids
from feedforge.llm.tokens import TextEncoder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone cloud amber quiet lantern meadow copper willow harbor signal ribbon".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    texts = [sentence(rng, n) for n in (1, 2, 3, 4, 40, 80, 300)]
    long = sentence(rng, 400)
    near = [long + f" tail{i}" for i in range(12)]
    odd = [None, "", " \t\n", "Été ÀÉ  word", "A b", "a B", "a b", "x" * 5000, "  two  spaces \n b ", "<|endoftext|> plain"]
    return texts + near + odd + [texts[4], texts[4].replace(" ", "\n"), texts[4] + " ", long, "!!! 123"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", 0) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def groups_of(links: list[tuple[int, int]], nodes) -> dict[int, int]:
    """Smallest id reachable from each node, by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_connected_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = chain + [(1, i) for i in range(2, 40)] + [(300, 300), (7, 500), (-4, 500)]
    random.Random(1).shuffle(links)
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == groups_of(links, {n for link in links for n in link})


def test_connected_components_of_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


# --- exact copies ---------------------------------------------------------------------------


def test_exact_duplicates_match_brute_force(docs):
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    bare = {i: re.sub(r"[\x20\x09-\x0D]", "", t) for i, t in texts.items()}
    same = defaultdict(list)
    for i, t in bare.items():
        same[t].append(i)
    for r in exact.deduplicate(docs).collect():
        members = same[bare[r["doc_id"]]]
        stays = min(members, key=lambda i: (-len(texts[i]), i))
        assert (r["keep_id"], r["group_size"], r["kept"]) == (stays, len(members), r["doc_id"] == stays)
        assert r["text_sha256"] == hashlib.sha256(bare[r["doc_id"]].encode()).hexdigest()


def test_a_later_batch_keeps_only_texts_new_to_the_index(spark, tmp_path):
    first = spark.createDataFrame([(1, "a b", None), (2, "c", None)], "doc_id long, text string, digest string")
    later = spark.createDataFrame([(0, "ab  ", None), (5, "d", None), (6, "d", None)], "doc_id long, text string, digest string")
    folder = str(tmp_path / "index")
    exact.deduplicate(first, exact.DigestIndex(spark, folder, 4)).collect()
    reopened = exact.DigestIndex(spark, folder, 4)
    found = {r["doc_id"]: (r["keep_id"], r["kept"]) for r in exact.deduplicate(later, reopened).collect()}
    assert found == {0: (1, False), 5: (5, True), 6: (5, False)}
    assert sorted(r["keep_id"] for r in reopened.rows().collect()) == [1, 2, 5]


def test_exact_duplicates_run_no_python(docs):
    plan = exact.deduplicate(docs)._jdf.queryExecution().toString()
    assert not re.search("Python|Arrow|Pandas", plan)


# --- near copies ----------------------------------------------------------------------------


def slow_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(docs):
    prints = {r["doc_id"]: slow_fingerprint(r["text"]) for r in docs.collect()}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    label = groups_of(links, prints)
    found = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in found} == {i: (f"{p:016x}", label[i]) for i, p in prints.items()}
    assert len(links) > 10


@pytest.mark.parametrize("longest", [100, 1])
@pytest.mark.parametrize("bits", [1, 2])
def test_similar_fingerprints_connect_all_and_only_close_values(spark, longest, bits):
    rng, values = random.Random(5), set()
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(6):
            values.add(value)
            for _ in range(rng.randrange(1, 4)):
                value ^= 1 << rng.randrange(64)
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    rows = spark.createDataFrame([(s,) for s in signed.values()], "simhash long")
    links = [(signed[a], signed[b]) for a in values for b in values if a < b and (a ^ b).bit_count() <= bits]
    edges = [(r["a"], r["b"]) for r in simhash.similar_fingerprints(rows, bits, longest).collect()]
    assert groups_of(edges, signed.values()) == groups_of(links, signed.values())


# --- mixing ---------------------------------------------------------------------------------


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 500), ("c", 700), ("c", None), ("d", 0)], "source string, size long")
    found = {r["source"]: r for r in mixing.source_rates(sizes).collect()}
    # weights a 3, b 1, c 2, d 3, null 1; 3315 words to share: a is full at 20, d at 0, c at 1400
    assert {k: round(r["target"], 6) for k, r in found.items()} == {"a": 20, "b": 947.5, "c": 1400, "d": 0, None: 947.5}


def test_mix_repeats_rows_to_their_target(spark):
    rows = [(i, sentence(random.Random(i), 5), "en", f"s{i % 4}", 1) for i in range(4000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    taken = Counter(r["source"] for r in mixed.collect())
    # equal sizes of 1000 documents and weights 3, 1, 2, 3: the first and last are full
    assert taken["s0"] == taken["s3"] == 2000
    assert abs(taken["s1"] - 2000 / 3) < 60 and abs(taken["s2"] - 4000 / 3) < 60
    assert Counter(r["doc_id"] for r in mixed.collect()) == Counter(r["doc_id"] for r in mixing.mix(docs.repartition(5)).collect())


# --- packing --------------------------------------------------------------------------------


def test_ids_around_every_kind_of_white_space():
    folder = os.environ["TOKENIZER_DIR"]
    plain, encoder = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), TextEncoder(folder)
    blanks = "\t\n\v\f\r\x1c\x1f\x85\u00a0\u2003\u2028\u200b\u3000"
    texts = [pattern.replace("_", blank) for blank in blanks for pattern in ("a _ _ b", "a _b", "a_ b c", " _", "a b _", "_ _a ", "a b_c d")]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u2").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_packed_pieces_restore_every_document(docs):
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    expected = {r["doc_id"]: plain.encode(r["text"] or "", add_special_tokens=False).ids + [1] for r in docs.collect()}
    pieces = packing.pack(docs, folder, length=256, with_ids=True).collect()
    restored, sequences = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: p["start"]):
        assert p["start"] == len(restored[p["doc_id"]]) and p["doc_tokens"] == len(expected[p["doc_id"]])
        restored[p["doc_id"]] += np.frombuffer(p["ids"], "<u2").tolist()
        sequences[p["sequence_id"]].append(p)
    assert restored == expected
    for parts in sequences.values():
        at = 0
        for p in sorted(parts, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at == 256 or at & (at - 1) == 0


def test_hilbert_neighbours_touch():
    side = np.arange(16)
    cells = np.array(np.meshgrid(side, side, side)).reshape(3, -1).T
    keys = packing.hilbert_key(cells, 4)
    assert sorted(keys) == list(range(16**3))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


# --- language -------------------------------------------------------------------------------

SPOKEN = {
    "en": "the and that with this have from they would there their what about which when make like time just know".split(),
    "de": "der die und das nicht eine auch sich werden haben wird über können schon wenn noch müssen diese zwischen".split(),
    "fr": "les des est dans pour que une sur avec plus par pas mais nous vous être fait cette aussi très".split(),
}


def test_language_of_texts_never_learnt_from(spark):
    rng, rows = random.Random(2), []
    for i in range(900):
        lang = rng.choice(list(SPOKEN))
        rows.append((i, " ".join(rng.choices(SPOKEN[lang], k=rng.randrange(4, 30))), lang, None, 0))
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language.fit(docs.filter("doc_id % 3 <> 0"))
    found = {r["doc_id"]: r for r in language.identify(docs, model).collect()}
    held_out = [i for i in found if i % 3 == 0]
    assert sum(found[i]["lang_pred"] == rows[i][2] for i in held_out) / len(held_out) > 0.97
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_texts_without_letters_and_models_without_languages(docs, nothing):
    none = language.fit(nothing)
    assert {r["lang_pred"] for r in language.identify(docs, none).collect()} == {"und"}
    model = language.fit(docs)
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs, model).collect()}
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert {i for i, lang in found.items() if lang == "und"} == {i for i, t in texts.items() if not regex.search(r"\p{L}", t or "")}
    signs = docs.sparkSession.createDataFrame([(0, "½ ² ① Ⅷ 7_"), (1, "½ ª"), (2, "漢")], "doc_id long, text string")
    assert {r["doc_id"] for r in language.identify(signs, model).collect() if r["lang_pred"] == "und"} == {0}
    kept = without_ids(docs, language.without_language(docs, model))
    assert kept.columns == docs.columns and kept.count() == sum(v != "und" for v in found.values())


def test_empty_tables_give_no_rows(nothing):
    for result in (exact.deduplicate(nothing), simhash.near_duplicates(nothing), mixing.mix(nothing), packing.pack(nothing)):
        assert result.collect() == []


def test_columns_of_clashing_names_pass_through(docs):
    names = "digest keep_id size weight place copies target source_size simhash component_id curve ids _rate".split()
    wide = docs.select("*", *[F.lit("x").alias(n) for n in names])
    assert mixing.mix(wide).columns == wide.columns
    n = docs.count()
    assert exact.deduplicate(wide).count() == simhash.near_duplicates(wide).count() == n
    assert packing.pack(wide).select("doc_id").distinct().count() == n


def test_copies_are_dropped_without_shuffling_texts(spark, tmp_path):
    """A short list of ids to drop goes to the documents, even if it comes from a large table."""
    rng = random.Random(8)
    rows = [(i, sentence(rng, 40), "en", "s", 1) for i in range(2000)]
    rows += [(2000 + i, rows[i][1] + " ", "en", "s", 1) for i in range(20)]  # made up, one space longer, so these stay
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8KB")
    try:
        for kept, ids in (
            (exact.without_copies(docs), range(20, 2020)),
            (without_ids(docs, docs.filter("doc_id % 1000 = 7")), [i for i in range(2020) if i % 1000 != 7]),
        ):
            assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
            assert sorted(r.doc_id for r in kept.collect()) == list(ids)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
