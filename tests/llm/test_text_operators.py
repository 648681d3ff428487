"""Operators on single texts, against plain loops over small made-up rows."""

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from plotline.llm import byte_tokens, packing, private_data, quality_ranking, quality_rules, vector_search

ODD_TEXTS = [None, "", " ", "\n\n", "a", "é " * 3, "x" * 50_000, "a b c d e f g h " * 300, "tab\tnew\r\nline  two"]


def some_texts(rng, n):
    pool = ["the", "of", "Eau", "ñandú", "a#b", "$$$", "x|y", "12", "it's", "日本", "end.\n", "\n", " ", "&"]
    return [" ".join(rng.choices(pool, k=rng.randrange(60))) for _ in range(n)]


def test_counts_equal_a_plain_loop():
    import pyarrow as pa

    texts = some_texts(random.Random(1), 200) + ODD_TEXTS
    found = np.column_stack(quality_rules.text_counts(pa.array(texts, pa.string()))).tolist()
    for text, got in zip(texts, found, strict=True):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        repeats = [len(lines) - len(set(lines)), len(repeated), len(lines)]
        assert got == [len(words), sum(map(len, words)), symbols, *repeats]


def test_rules_adapt_to_language_and_source(spark):
    """Made-up texts: source "code" is full of symbols, so only "news" fails for them."""
    rng = random.Random(3)
    prose = lambda: " ".join(rng.choices(["alpha", "beta", "gamma", "delta", "eps"], k=40))
    rows = [(i, "en", "news", prose()) for i in range(300)]
    rows += [(1000 + i, "en", "code", prose().replace("a ", "# ")) for i in range(300)]
    rows += [(5000, "en", "news", prose().replace("a ", "### ")), (5001, None, None, None), (5002, "en", "code", "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, source string, text string")
    found = {r["doc_id"]: r["kept"] for r in quality_rules.apply_quality_rules(docs).collect()}
    assert len(found) == len(rows)
    assert {i for i, kept in found.items() if not kept} >= {5000, 5001, 5002}
    assert sum(not found[i] for i in found if i < 5000) < 12
    assert quality_rules.apply_quality_rules(docs.limit(0)).count() == 0


def test_limits_come_from_the_texts_alone(spark):
    """Made-up texts: few signs fail in clean prose, one does not; a menu word between lines fails, one repeated line does not."""
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("alp", "bet", "gam", "del", "eps") for b in ("ha", "ro", "mi", "ta", "no", "si")]
    lines = lambda n: [" ".join(rng.choices(words, k=10)) for _ in range(n)]
    rows = [(i, "en", "news", "\n".join(lines(rng.randrange(20, 40)))) for i in range(300)]
    rows += [(1000, "en", "news", "\n".join(lines(29) + ["$ # " * 15]))]
    rows += [(1001, "en", "news", "\n".join(f"{x}\nhome" for x in lines(20)))]
    again = lines(25)
    rows += [(1002, "en", "news", "\n".join([*again, again[0]])), (1003, "en", "news", "\n".join(lines(4)) + " &")]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, source string, text string")
    found = {r["doc_id"]: r for r in quality_rules.apply_quality_rules(docs).collect()}
    assert not any(r["base_failed"] for r in found.values())
    assert {i for i, r in found.items() if not r["kept"]} == {1000, 1001}
    counts = quality_rules.count_texts(docs.where("doc_id < 1000"))
    [limits] = quality_rules.adaptive_limits(counts, 6.0, 200).collect()
    assert limits["max_symbol_share"] < 0.01 and limits["max_dup_line_share"] < 0.15 and limits["max_word_length"] < 7


def test_limits_change_smoothly_with_the_size_of_a_group(spark):
    """Made-up counts: the source "terse" has shorter words than the rest of its language."""
    limits = []
    for n in (199, 200):
        rows = [("en", "terse", 400 + i % 9, 100) for i in range(n)] + [("en", "wide", 700 + i % 9, 100) for i in range(900)]
        counts = spark.createDataFrame(rows, "lang string, source string, word_chars bigint, n_words bigint")
        counts = counts.selectExpr("*", "0L n_symbols", "0L n_dup_lines", "0L n_repeat_words", "10L n_lines")
        found = quality_rules.adaptive_limits(counts, 6.0, 200).where("source = 'terse'").collect()
        limits.append(found[0]["max_word_length"])
    assert abs(limits[0] - limits[1]) < 0.05


def test_plain_data_equals_the_patterns():
    """Addresses and numbers are made up."""
    rng = random.Random(4)
    pool = ["a", "b.c", "@", ".", "_", "%", "1", "23", "255", "256", " ", "-", "+", "(", ")", "4111111111111111", "\n"]
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    for _ in range(3000):
        text = "".join(rng.choices(pool, k=rng.randrange(1, 40)))
        expected = [(m.start(), 0, m.end()) for m in re.finditer(email, text)]
        for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
            if all(int(part) <= 255 for part in m[0].split(".")):
                expected.append((m.start(), 1, m.end()))
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = [int(c) for c in m[0] if c.isdigit()][::-1]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits))
            if 14 <= len(digits) <= 19 and luhn % 10 == 0:
                expected.append((m.start(), 2, m.end()))
        for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
            if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
                expected.append((m.start(), 3, m.end()))
        assert private_data.plain_spans(text) == sorted(expected)


@pytest.mark.parametrize(
    ("text", "kind", "hidden"),
    [
        ("mail jo.doe (at) example [dot] com now", "email", "jo.doe (at) example [dot] com"),
        ("jo at mail dot example dot org", "email", "jo at mail dot example dot org"),
        ("write anna at mail dot ch please", "email", "anna at mail dot ch"),
        ("(anna at cs dot uni dot example dot edu)", "email", "anna at cs dot uni dot example dot edu"),
        ("ask john dot doe at example dot com at noon", "email", "john dot doe at example dot com"),
        ("jo@mail dot example dot nl.", "email", "jo@mail dot example dot nl"),
        ("from 192 dot 168 dot 0 dot 1 today", "ip", "192 dot 168 dot 0 dot 1"),
        ("from 10.20 [dot] 0 dot 255.", "ip", "10.20 [dot] 0 dot 255"),
        ("jo at example [dot] museum", "email", "jo at example [dot] museum"),
        ("été: jo@exаmple.com", "email", "jo@exаmple.com"),
        ("ring plus one four one five five five five zero one two three", "phone", None),
        ("４１１１ １１１１ １１１１ １１１１.", "card", "４１１１ １１１１ １１１１ １１１１"),
    ],
)
def test_disguised_data_is_found_in_place(text, kind, hidden):
    """Addresses and numbers are made up."""
    [(start, number, end, disguised)] = [s for s in private_data.private_spans(text) if s[3]]
    assert private_data.KINDS[number] == kind and disguised
    assert text[start:end] == (hidden or text[5:])


def test_nothing_of_an_address_is_left_when_one_letter_is_disguised():
    """The address is made up."""
    address = "john.hackwood@pixy-vault.com"
    places = 0
    for look_alike, letter in private_data._LOOK_ALIKES.items():
        for at in (i for i, c in enumerate(address) if c == letter):
            text = f"to {address[:at]}{look_alike}{address[at + 1 :]}, please"
            assert private_data._mask(pa.array([text])).to_pylist() == ["to [EMAIL], please"]
            plain = [(*span, False) for span in private_data.plain_spans(text)]
            assert set(plain) < set(private_data.private_spans(text))
            places += 1
    assert places > 40


def test_spelled_words_without_an_address_stay():
    for text in ("look at the dot in the middle", "meet at example.com", "a dot b dot c at noon", "x dot com"):
        assert private_data.private_spans(text) == []
    assert private_data.private_spans("a dot " * 50_000 + "x" * 50_000 + " at " * 50_000) == []


def test_clean_texts_stay_and_reports_add_up(spark):
    rows = [(1, "look at the dot on it, one two"), (2, None), (3, "to a@b.co and +1 (017) 555-7713"), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    masked = docs.select(private_data.mask_private_data(docs["text"])).collect()
    assert [r[0] for r in masked] == [rows[0][1], None, "to [EMAIL] and [PHONE]", ""]
    report = {r["doc_id"]: r for r in private_data.private_data_report(docs).collect()}
    assert report[3]["spans"] == "email:3:9,phone:14:31" and report[3]["n_phone"] == 1
    assert report[3]["base_sha256"] == hashlib.sha256(b"email:3:9,phone:14:31").hexdigest()
    assert report[2]["spans"] == "" and report[2]["base_sha256"] == hashlib.sha256(b"").hexdigest()


def test_reports_count_each_kind_wherever_it_stands(spark):
    """Made-up addresses and numbers."""
    email, ip, card, phone = "a@b.co", "10.0.0.1", "4242 4242 4242 4242", "+1 (017) 555-7713"
    texts = [phone, f"{ip}, {ip}, {email}", f"{card}; {phone}; {email}; {email}", f"c at d dot com, {ip}", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = private_data.private_data_report(docs).orderBy("doc_id").select("n_email", "n_ip", "n_card", "n_phone").collect()
    assert [tuple(r) for r in rows] == [(0, 0, 0, 1), (1, 2, 0, 0), (2, 0, 1, 1), (0, 1, 0, 0), (0, 0, 0, 0)]


def test_ranks_of_a_tokenizer_file_give_its_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    texts = some_texts(random.Random(6), 150) + [t or "" for t in ODD_TEXTS] + ["a <|endoftext|> b", "a  b　 c  d"]
    texts += [f"a{chr(c)}1{chr(c)}. {chr(c)}{chr(c)}b" for c in range(0x3100)]
    with open(path, "rb") as file:
        ranks = byte_tokens.Ranks(byte_tokens.ranks_of_tokenizer(file.read()))
    for text in texts:
        assert ranks.encode(text, part_chars=40).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_every_piece_has_its_place(spark):
    rng = random.Random(8)
    rows = [(i, 0, rng.choice([1, 5, 40, 63, 64, rng.randrange(1, 65)])) for i in range(900)]
    pieces = spark.createDataFrame(rows, "doc_id bigint, piece int, length bigint")
    filled = {}
    for r in packing.pack_pieces(pieces, 64).collect():
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert sum(map(len, filled.values())) == 900
    # No packing needs fewer sequences than this: two pieces over 32 never share one.
    assert len(filled) <= 1.02 * max(sum(r[2] for r in rows) / 64, sum(r[2] > 32 for r in rows)) + 1
    assert packing.pack_pieces(pieces.limit(0), 64).count() == 0


def test_packing_moves_no_token_ids(spark):
    columns = "doc_id bigint, piece int, length bigint, piece_ids binary"
    packed = packing.pack_pieces(spark.createDataFrame([(i, 0, 1 + i % 9, b"x") for i in range(99)], columns), 16)
    assert packed.count() == 99
    plan = packed._jdf.queryExecution().executedPlan().toString()
    assert "piece_ids" not in plan[plan.index("Window") :]


def test_byte_tokens_round_trip():
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        lines = file.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
    whole = tiktoken.Encoding("whole", pat_str=byte_tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ours = byte_tokens.Ranks(byte_tokens.ranks_of_lines(lines))
    for text in some_texts(random.Random(9), 100) + [t or "" for t in ODD_TEXTS]:
        ids = ours.encode(text, part_chars=20)
        assert ids.tolist() == whole.encode_ordinary(text)
        assert ours.decode(ids) == text.encode()


def test_long_runs_of_any_characters_encode():
    """Made-up texts with long white space, which the split pattern alone can not take, and without Latin letters."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = byte_tokens.Ranks(byte_tokens.ranks_of_lines(file.read()))
    for space in (" ", "\n", "\t", " \n\u3000\x85"):
        for text in (f"a{space * 1500}b", f"{space * 1500} b {space * 1200}", f"б{space * 999}\n!", space * 1000 + "\x1f"):
            assert ranks.encode(text).tolist() == ranks.encoding.encode_ordinary(text)
        text = f"end.{space * (2_000_000 // len(space))}Start"
        assert ranks.decode(ranks.encode(text)) == text.encode()
    for text in ("Длинный текст без конца, " * 20_000, "نص طويل بلا نهاية " * 20_000, "一段很长的文字。" * 40_000):
        assert ranks.encode(text, 1000).tolist() == ranks.encoding.encode_ordinary(text)
    assert len(list(byte_tokens.safe_parts("Длинный текст " * 20_000, 1000))) > 200


def test_top_products_equal_all_products(spark):
    rng = np.random.default_rng(10)
    rows = [(i, [float(v) for v in rng.normal(0, 0.2, 20)]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(9)]
    bad = [(400, None), (401, []), (402, [None] * 20), (403, [float("nan")] * 20), (404, [float("inf")] * 20)]
    vectors = spark.createDataFrame(rows + bad, "vec_id bigint, embedding array<float>")
    whole = vector_search.whole_components(vectors)
    x = {r["vec_id"]: r["x"] for r in whole.collect()}
    assert set(x) == {i for i, _ in rows}
    expected = set()
    for q in (i for i in x if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(x[q], x[i], strict=True)), i) for i in x if i != q)
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    found = vector_search.top_products(whole.where("vec_id % 50 = 0"), whole, 5)
    assert {tuple(r) for r in found.collect()} == expected


def test_top_products_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 10)
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 60)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        x = np.random.default_rng(12).integers(-99, 99, (400, 20))
        rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, x array<bigint>")
        found = {tuple(r) for r in vector_search.top_products(rows.where("vec_id % 10 = 0"), rows, 5).collect()}
    finally:
        spark.conf.set(merging, before)
    expected = set()
    for q in range(0, 400, 10):
        scores = sorted((-int(x[q] @ x[i]), i) for i in range(400) if i != q)
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    assert found == expected


def test_quality_is_learned_from_preferences(spark):
    """Made-up texts: shouting is labelled poor."""
    rng = random.Random(11)
    rows = []
    for i in range(400):
        text = " ".join(rng.choices(["one", "two", "three", "four"], k=rng.randrange(5, 60)))
        rows.append((i, text.upper() + "!!" if i % 4 == 0 else text))
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id bigint, text string")
    labels = docs.where("doc_id < 200").selectExpr("doc_id", "int(doc_id % 4 != 0) as quality")
    model = quality_ranking.fit_quality(docs, labels)
    kept = {r["doc_id"] for r in quality_ranking.good_texts(docs.where("doc_id between 200 and 399"), model).collect()}
    assert len(kept ^ {i for i in range(200, 400) if i % 4}) <= 4
    scores = [r[0] for r in docs.select(quality_ranking.quality_score(docs["text"], model)).collect()]
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores)


def test_labels_meet_features_and_not_texts(spark):
    docs = spark.createDataFrame([(1, "one"), (2, None), (2, "two"), (None, "none")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (3, 1)], "doc_id bigint, quality int")
    marked = quality_ranking.labelled_features(docs, labels)
    assert sorted((r["doc_id"], r["quality"], len(r["features"])) for r in marked.collect()) == [
        (1, 1, 101), (2, 0, 101), (2, 0, 101)
    ]
    plan = marked._jdf.queryExecution().executedPlan().toString()
    assert plan.index("SortMergeJoin") < plan.index("ArrowEvalPython")
