"""Mixing, packing and fingerprints over small made-up documents."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import mix, with_written_position
from terracarbon.llm.fingerprints import fingerprint, fit_lexicon, likeness
from terracarbon.llm.mixing import block_slots, mix_sources
from terracarbon.llm.packing import pack_documents, plan_packing


def test_schedule_stays_within_one_block():
    weights, blocks = [50, 30, 12, 8, None], [5000, 3000, 1200, 800, 3]
    slots = block_slots(weights, blocks)
    order = sorted((slot, i) for i, own in enumerate(slots) for slot in own)
    assert [slot for slot, _ in order] == list(range(sum(blocks)))
    given = [0] * 5
    for t, (_, i) in enumerate(order[:10_000], 1):
        given[i] += 1
        assert all(abs(100 * n - (w or 0) * t) < 100 for n, w in zip(given, weights, strict=True))


def test_targets_hold_with_one_large_source_among_many():
    """The square roots of the sizes are the targets; one source holds a third of the text."""
    for many in (20, 500):
        blocks = [20_000] + [40_000 // (many - 1)] * (many - 1)
        weights = [n**0.5 for n in blocks]
        slots = block_slots(weights, blocks)
        for own, weight in ((slots[0], weights[0]), (slots[-1], weights[-1])):
            share = weight / sum(weights)
            assert all(abs(turn - share * slot) < 1 and abs(turn + 1 - share * (slot + 1)) < 1 for turn, slot in enumerate(own))


def test_mixing_keeps_every_row_and_gives_each_block_a_slot(docs, nothing):
    mixed = mix_sources(docs, block_size=500)
    assert sorted(map(str, mixed.select("doc_id", "text").collect())) == sorted(map(str, docs.select("doc_id", "text").collect()))
    blocks = mixed.select(F.coalesce("source", F.lit("")), "mix_block", "mix_slot").distinct()
    assert blocks.count() == blocks.select("mix_slot").distinct().count()
    assert mix_sources(nothing).count() == 0


def test_mixing_keeps_the_rows_of_thousands_of_sources(spark):
    source = F.when(F.col("id") % 3 == 0, "large").otherwise(F.concat(F.lit("site"), F.col("id") % 2500))
    many = spark.range(9000).select(F.col("id").alias("doc_id"), source.alias("source"), F.repeat(F.lit("word "), 20).alias("text"))
    mixed = mix_sources(many, block_size=1000)
    assert mixed.select("doc_id").distinct().count() == mixed.count() == 9000
    assert mixed.where("mix_slot is null or mix_slot < 0").count() == 0


def test_packing_gives_back_every_token(docs, nothing):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = pack_documents(docs, capacity=64).collect()
    sequences = {}
    for p in packed:
        assert len(p.ids) == p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    pieces = sorted((p.start, p.ids) for p in packed if p.doc_id == 53)
    text = docs.where("doc_id = 53").first().text
    assert [i for _, ids in pieces for i in ids] == tokenizer.encode(text, add_special_tokens=False).ids + [0]
    assert pack_documents(nothing).count() == 0


def test_added_tokens_keep_their_one_id(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made up for the test: web text that quotes the end mark of a text.
    texts = ["one  <|endoftext|>  two", "<|endoftext|><|endoftext|>", "a <|endoftext |> b\n\n<|endoftext|>"]
    packed = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), capacity=64)
    ids = {p.doc_id: p.ids for p in packed.collect()}
    assert [ids[i] for i in range(3)] == [tokenizer.encode(t, add_special_tokens=False).ids + [0] for t in texts]


def test_long_runs_of_blanks_are_packed(spark):
    # Made up for the test: runs so long that the faster library gives up on them.
    texts = ["a" + " " * 2_000_000 + "b", "\n" * 1_000_001]
    packed = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), with_ids=True)
    with_json = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packed.orderBy("doc_id", "piece").select("doc_id", "ids").collect()
    for i, text in enumerate(texts):
        got = [x for r in rows if r.doc_id == i for x in r.ids]
        assert got == [*with_json.encode(text, add_special_tokens=False).ids, 0]


def test_sequences_follow_the_written_mixture(spark, docs, nothing, tmp_path):
    mix(spark, docs, "").repartition(1).sortWithinPartitions("doc_id").write.parquet(f"{tmp_path}/one")
    spark.read.parquet(f"{tmp_path}/one").repartitionByRange(6, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{tmp_path}/six")
    written = with_written_position(spark.read.parquet(f"{tmp_path}/six"))
    places = [r.doc_id for r in written.orderBy("_position").collect()]
    assert places == sorted(places, key=lambda i: (i is not None, i))
    assert sorted(r._position for r in written.collect()) == list(range(docs.count()))
    packed = pack_documents(written.withColumn("doc_id", F.col("_position")), capacity=64, position="_position", stretch_docs=30).collect()
    plain = pack_documents(written, capacity=64).collect()
    assert sorted((p.length, p.ids) for p in packed) == sorted((p.length, p.ids) for p in plain)
    stretches, total = docs.count() // 30, docs.count()
    in_order = sorted((p.sequence_id, p.offset, p.doc_id * stretches // total, p.doc_id, p.length) for p in packed)
    assert [stretch for _, _, stretch, _, _ in in_order] == sorted(stretch for _, _, stretch, _, _ in in_order)
    firsts = [(sequence, doc) for sequence, offset, _, doc, _ in in_order if offset == 0]
    assert [s for s, _ in firsts] == list(range(len(firsts))) and [d for _, d in firsts] == sorted(d for _, d in firsts)
    for (s, o, _, _, n), (after, at, *_) in zip(in_order, in_order[1:]):
        assert o + n <= 64 and (at == o + n if after == s else at == 0)
    assert pack_documents(nothing.withColumn("at", F.lit(0)), position="at").count() == 0


def test_plan_is_near_the_lower_bound():
    counts = np.zeros(101, np.int64)
    for n in np.random.default_rng(1).integers(1, 101, 5000):
        counts[n] += 1
    runs = plan_packing(counts.copy(), 100)
    sequences = {s for length, _, first, _ in runs for s in [first]}
    assert sequences
    used = np.zeros(5001, np.int64)
    ranks = sorted(runs)
    for (length, start, first, offset), after in zip(ranks, [*ranks[1:], (0, 0, 0, 0)], strict=True):
        many = (after[1] if after[0] == length else counts[length]) - start
        used[first : first + many] += length
    assert used.max() <= 100
    assert (used > 0).sum() <= 1.03 * max(used.sum() / 100, counts[51:].sum())


def test_fingerprints_tell_edits_from_other_texts(docs, nothing):
    lexicon = fit_lexicon(docs)
    text = F.col("text")
    edited = F.concat(F.lit("new words at the start "), text)
    pairs = docs.where("length(text) > 400").select(
        likeness(fingerprint(text, lexicon), fingerprint(text, lexicon)).alias("same"),
        likeness(fingerprint(text, lexicon), fingerprint(edited, lexicon)).alias("edited"),
        likeness(fingerprint(text, lexicon), fingerprint(F.reverse(text), lexicon)).alias("other"),
    )
    row = pairs.agg(F.min("same"), F.avg("edited"), F.avg("other")).first()
    assert row[0] == 1.0 and row[1] > 0.5 > 0.1 > row[2]
    assert fit_lexicon(nothing) == [0] * len(lexicon)
    assert docs.where("text is null").select(fingerprint(text, lexicon)).first()[0].strip("0-") == ""


def test_copies_of_a_common_text_are_known_after_an_edit(spark):
    """Made-up texts, a third of them copies of one, whose last third is replaced by another text's start."""
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(rng.choice(words, 150)) for _ in range(400)]
    rows = [(i, texts[0] if i % 3 == 0 else text, texts[i - 1]) for i, text in enumerate(texts)]
    rows += [(1000, "one two three four five six", "w1 w2 w3")]
    table = spark.createDataFrame(rows, "doc_id long, text string, other string")
    lexicon = fit_lexicon(table)
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - third), F.substring("other", F.lit(1), third))
    near = table.select("doc_id", likeness(fingerprint(F.col("text"), lexicon), fingerprint(edited, lexicon)).alias("near"))
    copies = near.where("doc_id % 3 = 0")
    assert copies.where("near = 0").count() == 0
    assert near.where("doc_id = 1000").first().near > 0


def test_every_term_of_the_band_is_in_the_lexicon(spark):
    """Made-up texts with 125 terms, each in one to four of a hundred texts."""
    texts = spark.createDataFrame([(f"a{i} b{i % 25}",) for i in range(100)], "text string")
    assert sum((m & (1 << 64) - 1).bit_count() for m in fit_lexicon(texts)) >= 120
