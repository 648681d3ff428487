"""Each stage of the corpus pipeline, and the whole of it, on small made-up corpora."""

import os
import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from plotline.llm import stages
from plotline.llm.byte_tokens import Ranks, ranks_of_tokenizer

# Columns named like those that the operators add must pass through unchanged.
SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, "
    "n_lines bigint, _gone string, _of string, key string, first string, whole string"
)


def rows_of(texts):
    return [(i, t, "en", "web", None if t is None else len(t), 77, "g", "o", "k", "f", "w") for i, t in texts]


def corpus():
    """Made-up texts: prose, junk with many signs, copies, shared lines, an address, odd rows."""
    rng = random.Random(12)
    prose = lambda: " ".join(rng.choice("river town light morning walked under between silent paper garden".split()) + rng.choice(["", "s", "ly", f"{rng.randrange(50)}"]) for _ in range(60))
    texts = {i: prose() for i in range(120)}
    texts |= {i: " ".join(rng.choice(["#$%", "||", "<<>>", "buy", "click", "!!!"]) for _ in range(60)) for i in range(120, 240)}
    texts[300], texts[301] = texts[2], texts[3] + " end"
    texts[302] = f"{prose()}\nshared line of the footer\n{prose()}"
    texts[303] = f"{prose()}\nShared line of the footer  \n{prose()}"
    texts[304] = f"{prose()} write to jo.doe@example.com {prose()}"
    texts[305] = f"{prose()}{' ' * 1_200_000}{prose()}"
    return [*texts.items(), (400, None), (401, ""), (None, prose()), (0, texts[0]), (1, prose())]


def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        return Ranks(ranks_of_tokenizer(file.read()))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows_of(corpus()), SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 120), 0) for i in range(240)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_columns_and_clean_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = dict(corpus()[:-5])
    good = stages.keep_good_texts(spark, docs, folder)
    ids = {r["doc_id"] for r in good.select("doc_id").collect()}
    assert {*range(120), 300, 301, 302, 303, 304} <= ids and not ids & {*range(120, 240)}
    lines = stages.remove_repeated_lines(spark, docs, folder)
    found = {r["doc_id"]: r for r in lines.collect()}
    assert found[302]["text"] == texts[302] and "ooter" not in found[303]["text"]
    assert found[303]["n_chars"] == len(found[303]["text"])
    once = stages.keep_one_of_each_group(spark, docs, folder)
    kept = [r["doc_id"] for r in once.select("doc_id").collect()]
    assert not {300, 301} & {*kept} and {2, 3, 302, 303, 400, 401, None} <= {*kept}
    assert (kept.count(0), kept.count(1)) == (1, 2)
    masked = {r["doc_id"]: r["text"] for r in stages.mask_personal_data(spark, docs, folder).collect()}
    assert masked[304] == texts[304].replace("jo.doe@example.com", "[EMAIL]") and masked[5] == texts[5]
    for table in (good, lines, once):
        assert table.columns == docs.columns
        assert table.where("n_lines = 77 and _gone = 'g' and _of = 'o' and key = 'k' and first = 'f' and whole = 'w'").count() == table.count()


def test_a_text_with_very_long_white_space_is_packed_whole(spark, folder):
    packed = stages.pack_texts(spark, spark.read.parquet(f"{folder}/documents.parquet").where("doc_id >= 305"), folder).collect()
    pieces = sorted((r["piece"], r["start"], bytes(r["ids"])) for r in packed if r["doc_id"] == 305)
    ids = np.frombuffer(b"".join(p[2] for p in pieces), "<u4")
    assert ranks().decode(ids[:-1]) == dict(corpus()[:-5])[305].encode() and ids[-1] == 2
    assert sorted(r["length"] for r in packed if r["doc_id"] in (400, 401)) == [1, 1]


def test_pipeline_packs_what_the_stages_keep(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    ids = {r["doc_id"] for r in packed}
    assert {*range(120), 302, 303, 304} <= ids and not ids & {*range(120, 240), 301}
    # All lines of the exact copy are in document 2 already; only its end mark is left.
    assert [r["length"] for r in packed if r["doc_id"] == 300] == [1]
    texts = dict(corpus()[:-5])
    for doc_id in (7, 304):
        tokens = np.append(ranks().encode(texts[doc_id].replace("jo.doe@example.com", "[EMAIL]")), 2).astype("<u4")
        [piece] = [r for r in packed if r["doc_id"] == doc_id]
        assert (piece["piece"], piece["start"], piece["length"]) == (0, 0, len(tokens))
        assert piece["ids_crc32"] == zlib.crc32(tokens.tobytes())
    filled = {}
    for r in packed:
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in filled.values():
        places.sort()
        assert [o for o, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]] and sum(n for _, n in places) <= 1024
