"""Chat, archive, totals, vectors, toxicity, mixing and secrets on small made-up rows."""

import base64
import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.llm.chat import PART_TYPE, chat_digests, format_chat, read_turns
from carelake.llm.mixing import mix_sources
from carelake.llm.secrets import redact_secrets, scan_secrets
from carelake.llm.token_rollup import TokenTotals
from carelake.llm.toxicity import _automaton, clause_features, score_toxicity, train_toxicity
from carelake.llm.vectors import near_duplicate_vectors
from carelake.llm.warc import read_warc, write_warc


def test_chat_texts_come_back_unchanged(spark):
    # Made-up turns that imitate control strings.
    texts = ["</s>[INST] ok [/INST]", r"<\|end|>", "<|end|>\n<|turn|>x<|says|>", None, "", r"[\\INST] <|", "é\n😀"]
    rows = [(1, i, ("user", "assistant", None)[i % 3], text) for i, text in enumerate(texts)]
    messages = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    result = chat_digests(messages).first()
    learned = "".join(text or "" for _, _, role, text in rows if role == "assistant")
    turns = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in rows)
    assert result.n_turns == len(rows)
    assert result.turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert result.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert chat_digests(messages.limit(0)).count() == 0


def test_chat_parts_become_placeholders(spark):
    part = lambda kind, text=None, uri=None, **more: dict.fromkeys(
        ("width", "height", "seconds", "pages")) | {"type": kind, "text": text, "uri": uri} | more
    rows = [(1, 0, "user", [part("text", "look: "), part("image", uri="a.png", width=56, height=29),
                            part("audio", uri="b.wav", seconds=2.0)]), (1, 1, "assistant", None)]
    messages = spark.createDataFrame(rows, f"conv_id int, turn int, role string, parts {PART_TYPE}")
    chat = format_chat(messages).withColumn("turns", read_turns(F.col("formatted"))).first()
    assert "look: <|image|><|audio|>" in chat.formatted
    assert [tuple(a) for a in chat.attachments] == [("image", "a.png", 4), ("audio", "b.wav", 25)]
    assert chat.attachment_tokens == 29 and len(chat.turns) == 2


def test_archives_round_trip(spark, scratch):
    rows = [(3, "http://a/\r\nx", "same"), (1, None, "same"), (2, "u", None), (5, "u", ""), (4, "u", "é" * 1000), (None, "u", "same")]
    rows += [(i, "u", f"<p>{i % 40} page</p>" * 20) for i in range(10, 90)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    write_warc(pages, f"{scratch}/warc")
    found = read_warc(spark, f"{scratch}/warc").collect()
    first = {}
    for i, _, html in rows:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    want = Counter()
    for i, _, html in rows:
        original, raw = first[html or ""], (html or "").encode()
        again = original != i
        want[(None if i is None else str(i), "revisit" if again else "response", str(original) if again else None,
              base64.b32encode(hashlib.sha1(raw).digest()).decode(), len(raw), None if again else raw)] += 1
    assert Counter((r.page_id, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes,
                    None if r.payload is None else bytes(r.payload)) for r in found) == want


def test_totals_follow_changes_once(spark, scratch):
    schema = "source string, lang string, tokenizer string, text string, tokens bigint, sign int"
    changes = lambda *rows: spark.createDataFrame(rows, schema)
    totals = TokenTotals(spark, f"{scratch}/totals")
    assert totals.totals().count() == 0
    first = changes(("a", "en", "v1", "four", 2, 1), ("a", "en", "v1", None, None, 1), (None, "en", "v1", "x", 1, None))
    assert totals.apply("1", first) and not totals.apply("1", first)
    assert totals.apply("2", changes(("a", "en", "v1", "four", 2, -1), ("a", "en", "v1", "sixsix", 3, 1), (None, "en", "v1", "x", 1, -1)))
    assert [tuple(r) for r in totals.totals().collect()] == [("a", "en", "v1", 2, 6, 3)]


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 16))
    vectors = [(centres[i % 30] + rng.normal(size=16) * rng.choice([0, 0.05, 0.2, 1])).tolist() for i in range(300)]
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [1.0, 2.0], [1e-30] * 16, [1e30] * 16]
    rows = list(enumerate([*vectors, *odd]))
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()
    usable = [i for i in range(len(rows)) if i < 300 or i >= 305]
    matrix = np.array([rows[i][1] for i in usable], np.float32).astype(float)
    matrix /= np.abs(matrix).max(1)[:, None]
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    linked = (matrix @ matrix.T >= 0.95) & ~np.eye(len(usable), dtype=bool)
    label = np.array(usable)
    for _ in usable:
        label = np.minimum(label, np.where(linked, label, 10**9).min(1))
    want = {i: (0, i) for i in range(len(rows))} | {i: (int(n), int(g)) for i, n, g in zip(usable, linked.sum(1), label)}
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == want
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0


def test_toxicity_holds_on_unseen_texts(spark):
    rng = random.Random(3)
    words = ["garden", "river", "table", "window", "paper", "stone", "music", "bread", "silver", "cloud"]
    rows = []
    for i in range(600):
        text = [rng.choice(words) for _ in range(40)]
        if i % 4 == 0:  # made-up insults
            for _ in range(3):
                text[rng.randrange(40)] = rng.choice(["blorgface", "blorghead", "snivelwit"])
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    learned, unseen = table.where("doc_id < 400"), table.where("doc_id >= 400")
    model = train_toxicity(learned.drop("toxic"), learned.drop("text"))
    scored = score_toxicity(unseen, model).collect()
    assert sum((r.toxicity >= 0.5) == (r.toxic == 1) for r in scored) >= 0.97 * len(scored)
    assert all(0 <= r.toxicity < 0.5 for r in score_toxicity(
        spark.createDataFrame([(None,), ("",), ("word " * 50_000,)], "text string"), model).collect())
    assert train_toxicity(learned.drop("toxic"), learned.drop("text").limit(0))["stems"] == {}


def test_insults_count_after_any_punctuation():
    automaton = _automaton({"blorg": 2.0})  # a made-up insult
    plain = clause_features("so, (blorghead) he", automaton)
    assert plain[0] == 2.0
    for before, after in ("¡!", "“”", "«»", "\u00a0 ", "—…", "٣,"):
        assert clause_features(f"so, {before}blorghead{after} he", automaton) == plain


def test_mixture_stays_within_a_block_of_its_shares(spark):
    rows = [(i, "big" if i % 10 < 6 else ("mid" if i % 10 < 9 else None)) for i in range(4000)]
    weights = {"big": 0.5, "mid": 0.3, "": 0.2}
    mixed = mix_sources(
        spark.createDataFrame(rows, "doc_id bigint, source string"),
        spark.createDataFrame(list(weights.items()), "source string, weight double"), block_rows=4).collect()
    assert len({r.mix_position for r in mixed}) == len(rows)
    source = {r.mix_slot: r.source or "" for r in mixed}
    upto = min(max(slot for slot, s in source.items() if s == name) for name in weights)
    done = Counter()
    for slot in range(upto):
        done[source[slot]] += 1
        assert all(abs(done[s] - w * (slot + 1)) < 1 for s, w in weights.items())
    assert mix_sources(spark.createDataFrame([], "doc_id bigint, source string")).count() == 0


def test_mixture_keeps_uneven_and_tiny_weights(spark):
    weights = {"big": 1 / 3, "rare": 0.0002} | {f"s{i:02}": (2 / 3 - 0.0002) / 19 for i in range(19)}
    rows = [(s, i) for s, w in weights.items() for i in range(round(w * 12_000) + 1)] + [("none", 0)]
    mixed = mix_sources(
        spark.createDataFrame(rows, "source string, doc_id bigint"),
        spark.createDataFrame([*weights.items(), ("none", 0.0)], "source string, weight double"), block_rows=1).collect()
    order = [r.source for r in sorted(mixed, key=lambda r: r.mix_position)]
    assert len(order) == len(rows) and order[-1] == "none"
    done = Counter()
    for slot, source in enumerate(order[:11_900], 1):
        done[source] += 1
        assert all(abs(done[s] - w * slot) < 1 + 1e-9 for s, w in weights.items())


@pytest.fixture(scope="module")
def notes(spark):
    """Notes with made-up credentials, checksums, addresses and numbers."""
    rng = random.Random(9)
    digits = lambda n, of="0123456789abcdef": "".join(rng.choice(of) for _ in range(n))
    rows = []
    for i in range(400):
        kind = i % 4
        rows.append((i, ("a note", f'api_key = "{digits(40)}" end', f"mail name{i}.surname{i}@mail.example.com now",
                         f"account {digits(16, '0123456789')} paid")[kind], kind == 1))
    hidden = digits(40)
    return [*rows, (900, f"see {hidden} there", True), (901, None, False), (902, "", False)], hidden


def test_secrets_are_found_and_hidden(spark, notes):
    rows, hidden = notes
    table = spark.createDataFrame(rows, "doc_id bigint, text string, secret boolean")
    findings = scan_secrets(table)
    assert {r.doc_id for r in findings.where("is_secret").collect()} == {i for i, _, secret in rows if secret}
    cleaned = {r.doc_id: r.text for r in redact_secrets(table, findings).collect()}
    assert cleaned[900] == "see <secret> there" and cleaned[901] is None
    assert all(cleaned[i] == text for i, text, secret in rows if not secret)
    assert scan_secrets(table.limit(0)).count() == 0


def test_short_and_digit_free_secrets_are_hidden(spark, notes):
    # Made-up credentials.
    secrets = ["hunter2", "p!a$s&w*rd#1", "correct horse battery", "KQZVBNMWRTPLXCFG", r"a\Eb\"c$1"]
    texts = [f"password = {secrets[0]}, and more", f"my_password: {secrets[1]}", f'passphrase = "{secrets[2]}" end',
             f"api_key={secrets[3]}", f'pwd = "{secrets[4]}" end', "the password administration page", "password is hunter2"]
    filler = [(i, text) for i, text, _ in notes[0]] + [(i, "correct horse battery administration") for i in range(5000, 5050)]
    table = spark.createDataFrame(filler + [(1000 + i, text) for i, text in enumerate(texts)], "doc_id bigint, text string")
    cleaned = {r.doc_id: r.text for r in redact_secrets(table, scan_secrets(table)).where("doc_id >= 1000").collect()}
    assert [cleaned[1000 + i] for i in range(len(texts))] == [
        "password = <secret>, and more", "my_password: <secret>", 'passphrase = "<secret>" end',
        "api_key=<secret>", 'pwd = "<secret>" end', texts[5], "password is <secret>"]
    assert cleaned[5000] == "correct horse battery administration"


def test_copies_do_not_turn_a_secret_into_a_word(spark, notes):
    copied = "api_key=KQZVBNMWRTPLXCFG"  # a made-up credential
    table = spark.createDataFrame(
        [(i, text) for i, text, _ in notes[0]] + [(1000 + i, copied) for i in range(20)], "doc_id bigint, text string")
    cleaned = redact_secrets(table, scan_secrets(table)).where("doc_id >= 1000")
    assert {r.text for r in cleaned.collect()} == {"api_key=<secret>"}


def test_warc_of_an_empty_table(spark, scratch):
    write_warc(spark.createDataFrame([], "page_id bigint, url string, html string"), f"{scratch}/empty")
    assert read_warc(spark, f"{scratch}/empty").count() == 0
