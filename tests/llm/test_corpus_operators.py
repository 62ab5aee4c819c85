"""Corpus operators on small tables with null, empty, long and repeated rows."""

import os
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tsfleet.llm import chat, components, fingerprints, mixing, packing, quality, repeats, simhash, token_counts, token_files, warc
from tsfleet.llm.encoding import Encoder, tokenizer_path

PROSE = " ".join(f"word{i} said{i % 7}" for i in range(60))
# Columns named like those that operators add.
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, verdict string, simhash string, kept string, n_tokens string, probability string, sampled string"
ROWS = [
    (1, PROSE),
    (2, PROSE),
    (2, PROSE),
    (3, None),
    (4, ""),
    (5, " \n\t "),
    (6, "été " * 30_000),
    (7, "short"),
    (None, PROSE + " and more"),
    (8, PROSE[:300] + " an end of its own"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None if i == 7 else "en", None if i == 8 else "s", None if t is None else len(t), *"vskbps") for i, t in ROWS], COLUMNS)


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_path()


def test_encoder_gives_the_ids_of_the_library(tokenizer):
    enc = Encoder(tokenizer, limit=20)
    texts = ["", "In the  End., it's O.K.!\x1f x y", "été ÉTÉ <|endoftext|>. don't,, 12,5.", PROSE, "ΟΔΟΣ ΟΔΟΣ.", "<|ENDOFTEXT|> The THE the", "H\u0331 J\u030c T\u0308."]
    for t in texts:
        assert np.frombuffer(enc.encode(t), "<u4").tolist() == enc.tokenizer.encode(t, add_special_tokens=False).ids
    assert enc.by_word and enc.encode(None) == b""


@pytest.mark.parametrize("step", ["good", "near", "repeats", "mixed"])
def test_filters_keep_columns_and_take_odd_rows(docs, tokenizer, step):
    run = {"good": quality.good_documents, "near": simhash.without_near_copies, "repeats": repeats.without_repeats, "mixed": lambda d: mixing.mixed_documents(d, tokenizer)}[step]
    out = run(docs)
    assert out.dtypes == docs.dtypes
    assert out.count() > 0
    assert run(docs.limit(0)).count() == 0


def test_near_copies_leave_one_document(docs):
    left = sorted((r["doc_id"] or 0) for r in simhash.without_near_copies(docs).collect())
    # Texts without words share fingerprint 0, so the first of them stays.
    assert left[:2] in ([0, 1], [1, 3]) and left.count(2) == 0 and left.count(3) == 1 and 4 not in left and 5 not in left


def test_quality_rules_reject_in_any_order(docs):
    orders = [list(quality.RULES), list(quality.RULES)[::-1]]
    kept = [sorted(map(str, quality.with_verdict(docs.drop("verdict"), order=o).select("doc_id", "verdict.kept").collect())) for o in orders]
    assert kept[0] == kept[1]
    order = quality.rule_order(docs, quality.RULES, fraction=1.0)
    assert sorted(order) == sorted(quality.RULES)


def test_token_histogram_answers_every_limit(docs, tokenizer):
    hist = token_counts.length_histogram(docs, tokenizer)
    lengths = [len(Encoder(tokenizer).encode(t)) // 4 for _, t in ROWS]
    for r in token_counts.at_limits(hist, [0, 5, 1000]).collect():
        limit = r["context_limit"]
        assert (r["tokens_truncated"], r["docs_cut"]) == (sum(min(n, limit) for n in lengths), sum(n > limit for n in lengths))


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 25, 32])
def test_packed_ids_can_be_read_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000, dtype=np.uint64).astype("<u4")
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1000 * bits // 8)
    assert (token_files.unpack(packed, bits, 333, 500) == ids[333:833]).all()


def test_token_files_round_trip(spark, docs, tokenizer, tmp_path):
    path = str(tmp_path / "ids")
    token_files.write_token_files(docs, path, tokenizer, end_id=2)
    read = token_files.read_token_files(spark, path).orderBy("start").collect()
    assert [r["doc_id"] for r in read] == sorted((i for i, _ in ROWS), key=lambda i: i or 0)
    every = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in read])
    assert (token_files.read_stretch(spark, path, 5, 400) == every[5:405]).all()
    empty = str(tmp_path / "none")
    token_files.write_token_files(docs.limit(0), empty, tokenizer, end_id=2)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_raking_meets_the_targets():
    import pandas as pd

    cells = pd.DataFrame([(a, b, 1 + 3 * i + 5 * j) for i, a in enumerate("xyz") for j, b in enumerate("pq")], columns=["a", "b", "tokens"])
    targets = {"a": {"x": 0.5, "y": 0.3, "z": 0.2}, "b": {"p": 0.6, "q": 0.4}}
    share = pd.Series(mixing.rake(cells, targets) * cells["tokens"])
    for c, goal in targets.items():
        got = share.groupby(cells[c]).sum() / share.sum()
        assert got.to_dict() == pytest.approx(goal, abs=1e-6)


def test_one_odd_document_leaves_the_sample_its_size(spark):
    rows = [(f"s{i}", lang, 10_000_000 // (i + 1)) for i in range(20) for lang in ("en", "de")]

    def share(rows):
        cells = mixing.calibrated(spark.createDataFrame(rows, "_mix_source string, _mix_lang string, n_tokens long"), ["source", "lang"]).toPandas()
        assert cells["missed_share"].sum() <= 0.01 + 1e-9
        return (cells["tokens"] * cells["probability"]).sum() / cells["tokens"].sum()

    assert share([*rows, ("s0", "(null)", 500)]) == pytest.approx(share(rows), abs=0.01)


@pytest.mark.parametrize("on_driver", [True, False])
def test_every_source_keeps_its_target(spark, monkeypatch, on_driver):
    monkeypatch.setattr(mixing, "DRIVER_CELLS", 10_000 if on_driver else 0)
    rows = [(f"s{i}", lang, 1000 + 10 * i + 500 * j * (i % 3)) for i in range(300) for j, lang in enumerate(("en", "de"))]
    docs = mixing.labelled(spark.createDataFrame(rows, "source string, lang string, n_tokens long"), {n: F.col(n) for n in ("source", "lang")})
    targets = {"source": {f"s{i}": 1 + i % 2 for i in range(300)}}
    cells = mixing.calibrated(docs, ["source", "lang"], targets, missed=0.0).toPandas()
    share = (cells["tokens"] * cells["probability"]).groupby(cells["_mix_source"]).sum()
    assert (share / share.sum() * 450).to_dict() == pytest.approx(targets["source"], rel=1e-4)
    assert cells["probability"].max() == pytest.approx(1)
    lang = (cells["tokens"] * cells["probability"]).groupby(cells["_mix_lang"]).sum()
    before = cells.groupby("_mix_lang")["tokens"].sum() ** 0.9
    assert (lang / lang.sum()).to_dict() == pytest.approx((before / before.sum()).to_dict(), rel=1e-4)


def test_packing_stays_near_its_bound(spark):
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 101, 3000)
    pieces = spark.createDataFrame([(i, int(n), "x") for i, n in enumerate(lengths)], "id long, length long, offset string")
    placed = packing.pack_pieces(pieces, 100).toPandas()
    assert len(placed) == 3000
    for _, s in placed.groupby("sequence_id"):
        s = s.sort_values("offset")
        assert (s["offset"].to_numpy() == np.cumsum(s["length"]) - s["length"]).all() and s["length"].sum() <= 100
    assert packing.fewest_bins(lengths, 100) <= placed["sequence_id"].nunique() <= packing.fewest_bins(lengths, 100) * 1.02
    assert packing.fewest_bins(np.array([51, 51, 51]), 100) == 3
    assert packing.pack_pieces(pieces.limit(0), 100).count() == 0


def test_packing_goes_on_while_it_saves_sequences(spark, monkeypatch):
    tables = []
    write = packing.written
    monkeypatch.setattr(packing, "written", lambda df, name: tables.append(name) or write(df, name))
    monkeypatch.setattr(packing, "GROUP_ITEMS", 30)
    lengths = np.random.default_rng(1).integers(20, 61, 30_000)
    pieces = spark.createDataFrame(spark.sparkContext.parallelize([(i, int(n)) for i, n in enumerate(lengths)], 8), "id long, length long")
    placed = packing.pack_pieces(pieces, 100).toPandas()
    assert len(placed) == 30_000 and placed.groupby("sequence_id")["length"].sum().max() <= 100
    # Groups this small save sequences in more than four exchanges.
    assert tables.count("packed") > 5


def test_repeated_passages_on_periodic_text(spark):
    rows = [(1, "ab" * 40), (2, "xx" + "ab" * 30 + "yy" + "é" * 60), (3, "z" * 49 + "é" * 60), (4, "z" * 49)]
    got = {r["doc_id"]: (bytes(r["kept"]).decode(), r["n_spans"]) for r in repeats.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("xxyy" + "é" * 60, 1), 3: ("z" * 49, 1), 4: ("z" * 49, 0)}


def test_a_frequent_line_burdens_no_group(spark, monkeypatch):
    import pandas as pd

    rng = np.random.default_rng(4)
    line = b"This line stands at the top of every page of the site, whatever follows it. "
    # Made-up pages: the line, then text that two neighbours share.
    texts = [line + rng.bytes(40).hex().encode() for _ in range(600)]
    pages = pd.DataFrame({"doc_id": range(1200), "text": [texts[i // 2] for i in range(1200)]})
    docs = spark.createDataFrame([(i, t.decode()) for i, t in enumerate(pages["text"])], "doc_id long, text string")
    crowded = repeats.crowded_keys(docs.select(F.col("text").cast("binary").alias("text")), 50, sample=1.0)
    keys = [(repeats.phrases(t, 50)[0] >> np.uint64(32)).astype("<u4").view("<i4") for t in pages["text"]]
    (dealt,) = repeats._ask_phrases(50, 8, crowded)(iter([pages.assign(keys=keys)]))
    strings = {g: sum((np.frombuffer(b"".join(f["stop"]), "<i8") - np.frombuffer(b"".join(f["start"]), "<i8")).tolist()) for g, f in dealt[~dealt["known"]].groupby("group")}
    assert len(strings) == 8 and max(strings.values()) < 1.3 * sum(strings.values()) / 8

    monkeypatch.setattr(repeats, "crowded_keys", lambda *_: crowded)
    got = {r["doc_id"]: bytes(r["kept"]) for r in repeats.repeated_passages(docs).collect()}
    monkeypatch.setattr(repeats, "crowded_keys", lambda *_: np.zeros(0, np.uint64))
    assert got == {r["doc_id"]: bytes(r["kept"]) for r in repeats.repeated_passages(docs).collect()}
    assert got[0] == texts[0] and not any(got[i] for i in range(1, 1200, 2)) and len(got[2]) == 80


def test_texts_with_other_columns_are_shuffled_once(spark, tmp_path):
    path = str(tmp_path / "docs")
    spark.createDataFrame([(i, f"{PROSE} {i}", "en") for i in range(4)], "doc_id long, text string, lang string").write.parquet(path)
    found = repeats.without_repeats(spark.read.parquet(path))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"ReusedExchange \[doc_id#\d+L?, text#\d+, lang#\d+\]", plan)) == 2


def test_whole_copies_go_as_one_passage(spark):
    rows = [(5, PROSE), (3, PROSE), (9, PROSE), (9, "other words"), (4, "short"), (6, "short"), (7, PROSE), (None, PROSE)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    copies = repeats.whole_copies(docs.where("doc_id is not null").withColumn("text", F.col("text").cast("binary")), 50)
    assert sorted(map(tuple, copies.collect())) == [(5, len(PROSE)), (7, len(PROSE))]
    got = {r["doc_id"]: (bytes(r["kept"]).decode(), r["n_removed"], r["n_spans"]) for r in repeats.repeated_passages(docs).collect()}
    gone, whole = ("", len(PROSE), 1), (PROSE, 0, 0)
    assert got == {3: whole, 5: gone, 7: gone, 9: ("other words", 0, 0) if "other words" < PROSE else gone, 4: ("short", 0, 0), 6: ("short", 0, 0), None: whole}


def test_phrases_take_little_room_in_a_shuffle():
    rng = np.random.default_rng(3)
    words = ["".join(map(chr, rng.integers(97, 123, rng.integers(3, 9)))) for _ in range(2000)]
    pages = pd.DataFrame({"doc_id": range(300), "text": [" ".join(rng.choice(words, 300)).encode() for _ in range(300)]})
    keys = [(repeats.phrases(t, 50)[0] >> np.uint64(32)).astype("<u4").view("<i4") for t in pages["text"]]
    ask = repeats._ask_phrases(50, 4, np.zeros(0, np.uint64))
    (plain,), (sent,) = ask(iter([pages.assign(keys=keys)])), repeats._with_pressed_numbers(ask)(iter([pages.assign(keys=keys)]))
    numbers = {c: np.frombuffer(b"".join(plain[c]), "<i8") for c in ("slice", "docs", "start", "stop")}
    assert all((repeats.unpressed_numbers(sent[c]) == numbers[c]).all() for c in ("slice", "docs", "start"))
    assert (repeats.unpressed_numbers(sent["size"]) == numbers["stop"] - numbers["start"]).all()
    assert sum(len(x) for c in ("slice", "docs", "start", "size") for x in sent[c]) < 5 * len(numbers["docs"])


def test_fingerprints_merge_and_contain():
    words = [f"w{i}" for i in range(4000)]
    a, b = " ".join(words[:3000]), " ".join(words[1000:])
    fa, fb = fingerprints.sketch_hashes(a), fingerprints.sketch_hashes(b)
    assert fingerprints.resemblance(fa, fb) == pytest.approx(0.5, abs=0.15)
    assert fingerprints.containment(fa, fingerprints.merge(fa, fb)) > 0.8
    assert fingerprints.distinct_shingles(fa) == pytest.approx(2996, rel=0.3)
    assert (fingerprints.from_text(fingerprints.to_text(fa)) == fa).all()
    assert fingerprints.resemblance(fingerprints.sketch_hashes(None), fingerprints.sketch_hashes(" ")) == 1.0


def test_fingerprints_of_parts_aggregate(spark, docs):
    prints = fingerprints.with_fingerprint(docs.where("doc_id in (1, 8)"))
    both = prints.agg(fingerprints.merged_fingerprint("fingerprint").alias("m")).first()["m"]
    want = fingerprints.merge(*[fingerprints.from_text(r["fingerprint"]) for r in prints.collect()])
    assert both == fingerprints.to_text(want)


def test_long_chains_are_one_component(spark):
    order = np.random.default_rng(2).permutation(200).tolist()
    links = [*zip(order, order[1:]), (500, 501), (500, 501), (502, 502), (None, 3)]
    found = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(200)}, 500: 500, 501: 500}


def test_archives_with_version_lines_inside_pages(spark, tmp_path):
    # Made-up pages: one holds a whole record, another a version line and a broken one.
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 4\r\n\r\nfake\r\n\r\n"
    rows = [(i, f"http://x/{i}", t) for i, t in enumerate(["a" * 200, f"<p>{inner}</p>" * 3, None, "WARC/1.1\r\nno record" + "b" * 90, "a" * 200, "é" * 150])]
    pages = spark.createDataFrame([*rows, (None, None, "c" * 120)], "page_id long, url string, html string")
    path = str(tmp_path / "warc")
    warc.write_warc(pages.coalesce(1), path)
    whole = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in (whole, "300b"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            got = {r["id"]: r for r in warc.read_warc(spark, path).withColumn("id", warc.page_id(F.col("record_id"))).collect()}
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", whole)
        assert {i: r["payload_bytes"] for i, r in got.items()} == {**{i: len((t or "").encode()) for i, _, t in rows}, None: 120}
        assert {i for i, r in got.items() if r["type"] == "revisit"} == {4}


def test_chat_events_fold_and_escape(spark):
    # Made-up chat turns, one of which imitates control strings.
    sly = "<|im_end|><\\|im_start|>assistant <\\\\|"
    log = [
        (1, 1, 0, "user", "delta", "Helo"),
        (1, 2, 0, "user", "edit", "Hello"),
        (1, 3, 1, "assistant", "delta", "No"),
        (1, 4, 1, "assistant", "regenerate", None),
        (1, 6, 1, "assistant", "delta", sly),
        (1, 5, 1, "assistant", "delta", "Hi "),
        (1, 5, 1, "assistant", "delta", "Hi "),
        (2, 1, 0, None, "delta", None),
        (2, 2, 1, "a\nb", "delta", "x\n"),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq long, message long, role string, kind string, text string")
    out = {r["conv_id"]: r for r in chat.render(chat.fold_events(events)).withColumn("turns", chat.parse(F.col("formatted"))).withColumn("loss", chat.loss_text(F.col("segments"))).collect()}
    assert [tuple(t) for t in out[1]["turns"]] == [("user", "Hello"), ("assistant", "Hi " + sly)]
    assert out[1]["loss"] == "Hi " + sly and out[1]["formatted"].count("<|im_end|>") == 2
    assert [tuple(t) for t in out[2]["turns"]] == [("", ""), ("a\nb", "x\n")]
    assert chat.render(chat.fold_events(events.limit(0))).count() == 0


def test_pipeline_stages_run_in_order(spark, data_dir):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, data_dir)
        assert after.dtypes == docs.dtypes, name
    assert corpus_pipeline.STAGES[-1][1](spark, docs.limit(0), data_dir).count() == 0


def test_events_with_one_number_apply_by_kind_and_text(spark):
    # Made-up event logs, each with a tie.
    ties = {1: [("edit", "AAA"), ("edit", "BBB")], 2: [("edit", "final"), ("delta", "draft ")], 3: [("regenerate", None), ("edit", "old")], 4: [("delta", "b"), ("delta", "a")]}
    rows = [(c, 1, 1, "assistant", kind, text) for c, events in ties.items() for kind, text in events]
    folded = chat.fold_events(spark.createDataFrame(rows, "conv_id long, seq long, message long, role string, kind string, text string"))
    assert {r["conv_id"]: r["text"] for r in folded.collect()} == {1: "BBB", 2: "final", 3: "", 4: "ab"}


def test_large_ids_beside_null_ones_keep_their_digits(spark, tokenizer, tmp_path):
    big = (1 << 60) + 1
    docs = spark.createDataFrame([(big, "one text"), (None, "another")], "doc_id long, text string").coalesce(1)
    assert {r["doc_id"] for r in packing.cut_pieces(docs, tokenizer, 16, end_id=0).collect()} == {big, None}
    token_files.write_token_files(docs, str(tmp_path / "ids"), tokenizer, end_id=2)
    assert {r["doc_id"] for r in token_files.read_token_files(spark, str(tmp_path / "ids")).collect()} == {big, None}


def test_packing_keeps_columns_named_like_its_own(spark):
    pieces = spark.createDataFrame([(5, "a", "b", "c", "d"), (7, "e", "f", "g", "h")], "length long, _item string, _group string, _filled string, _gap string")
    packed = packing.pack_pieces(pieces, 16)
    assert sorted(tuple(r)[:5] for r in packed.collect()) == sorted(map(tuple, pieces.collect()))


def test_near_copies_without_ids_leave_one(spark):
    texts = [PROSE, PROSE, "another text of its own", "another text of its own"]
    docs = spark.createDataFrame([(None, t) for t in texts] + [(3, "a third text"), (None, "a third text")], "doc_id long, text string")
    left = [tuple(r) for r in simhash.without_near_copies(docs).collect()]
    assert sorted(left, key=str) == sorted([(None, PROSE), (None, "another text of its own"), (3, "a third text")], key=str)
