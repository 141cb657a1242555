"""The stages one after the other on a small corpus made here."""

import random

import corpus_pipeline as c


def test_decisions_take_effect(spark, documents, scratch_dir):
    rng = random.Random(8)
    some = lambda n: " ".join("".join(rng.choice("aeiourstln") for _ in range(rng.randrange(2, 9))) for _ in range(n)) + "."
    junk = lambda n: " ".join(f"{rng.choice('ABCD')}### $$" for _ in range(n))
    item, passage = some(30), some(70)
    good = [some(rng.randrange(60, 200)) for _ in range(60)]
    special = [good[0], good[1] + " end", f"{some(40)} {passage}", f"{some(90)} {passage}", f"{item} {some(50)}"]
    texts = good + special + [junk(rng.randrange(20, 90)) for _ in range(60)] + [None, ""]
    docs = documents(texts)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, int(i < 65), 0) for i in range(125)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept, steps = spark.read.parquet(f"{scratch_dir}/documents.parquet"), []
    for i, (_, stage) in enumerate(c.STAGES):
        out = stage(spark, kept, scratch_dir)
        if i < 4:
            assert out.columns == docs.columns
        out.write.parquet(f"{scratch_dir}/step{i}")
        kept = spark.read.parquet(f"{scratch_dir}/step{i}")
        steps.append({r.doc_id: r for r in kept.collect() if r.doc_id < 125})
    assert set(steps[0]) == set(range(65))
    assert set(steps[1]) == set(range(65)) - {60, 61}
    assert passage in steps[2][62].text and passage.split()[5] not in steps[2][63].text.split() and steps[2][63].n_chars == len(steps[2][63].text)
    assert all(steps[2][i].text == texts[i] for i in range(60))
    assert set(steps[3]) == set(steps[2]) - {64}
    assert set(steps[4]) == set(steps[3]) and all(r.n_tokens > 0 for r in steps[4].values())


def test_short_quotes_do_not_reach_the_tokens(spark, documents, scratch_dir):
    item, rest = " ".join(f"q{i}" for i in range(13)), " ".join(f"w{i}" for i in range(400))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    row = c.drop_benchmark_quotes(spark, documents([f"{rest} {item} {rest}"]), scratch_dir).first()
    assert (row.text, row.n_chars) == (f"{rest} {rest}", 2 * len(rest) + 1)
