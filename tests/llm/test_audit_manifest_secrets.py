"""The filter audit, the hash tree and the secret scan against plain Python versions, on rows made up for the test."""

import hashlib
import re
import zlib
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from urbanflow.llm import filter_audit, merkle_manifest, secret_scan

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, part string, size string, failed string"
LABELS = "doc_id bigint, quality int, toxic int"


def made_up_documents():
    long = " ".join(f"Word{i % 150}" for i in range(400))
    texts = [
        None, "", "one two", "a # b", long, long, long.lower(), long.lower() + " $", "same " * 300, "ÉCOLE d'été", "\x1f x\x85y",
        "one two", " ".join(f"w{i}" for i in range(250)), " ".join(f"w{i}" for i in range(250)),
    ]
    rows = [(i * 7 % 61, t, [None, "en", "", "pt"][i % 4], [None, "web", ""][i % 3], None if i % 5 == 0 else i, "clash", None, "E")
            for i, t in enumerate(texts * 2)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


# --- filter audit

def test_audit_equals_applying_the_filters_in_every_order(spark, docs, nothing):
    rows = made_up_documents()
    labels = [(r[0], r[0] % 2, int(r[0] % 3 == 0)) for r in rows[::2]]
    first = {}
    for doc_id, text, *_ in rows:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)

    def failed(doc_id, text):
        words = WORD.findall(text)
        return {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < doc_id}

    quality = {i: (good, toxic) for i, good, toxic in labels}
    expected, shares = {}, {}
    for part in {r[3] or "" for r in rows}:
        members = [(failed(r[0], r[1] or ""), *quality.get(r[0], (0, 0))) for r in rows if (r[3] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, letter in enumerate(order, 1):
                gone = [m for m in left if m[0][letter]]
                left = [m for m in left if not m[0][letter]]
                fails = [m for m in members if m[0][letter]]
                expected[part, order, step] = [
                    len(left), len(gone), len(fails) - len(gone), sum(sum(m[0].values()) == 1 for m in fails),
                    sum(m[1] for m in gone), sum(m[2] for m in gone)]
                shares[part, letter] = shares.get((part, letter), 0) + len(gone)
    got = filter_audit.audit_filters(docs, spark.createDataFrame(labels * 2, LABELS)).collect()
    assert len(got) == len(expected) == 2 * 600
    assert {(r.part, r.filter_order, r.step): [r[c] for c in filter_audit.COUNTS] for r in got} == expected
    assert {(r.part, r.filter_order[r.step - 1]): r.shapley for r in got} == shares
    assert filter_audit.audit_filters(nothing, spark.createDataFrame([], LABELS)).count() == 0


# --- hash tree

def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """The root, and for each node the siblings left and right on its way up."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(place):
            run = p - p % 8
            paths[i].append(("".join(nodes[run:p]), "".join(nodes[p + 1:run + 8])))
            place[i] = p // 8
        nodes = [sha("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


@pytest.mark.parametrize("height, sizes", [(4, [1, 9, 30]), (1, [1, 8, 9, 65, 300]), (1, [3]), (2, [1] * 70)])
def test_manifest_equals_a_plain_tree(spark, height, sizes):
    """Small blocks make the tree span several rounds, as it does for a large table."""
    parts = [None, "", *[f"part{i:03}" for i in range(len(sizes))]][:len(sizes)]
    rows, subroots, below = [], [], {}
    for part, size in zip(parts, sizes):
        leaves = [sha(f"{part}{i}") for i in range(size)]
        rows += [(i * 10 + len(subroots), part, leaf, sha("changed") if i % 3 == 1 else leaf) for i, leaf in enumerate(leaves)]
        subroot, paths = plain_tree(leaves)
        below |= {(i * 10 + len(subroots), part): (subroot, path, len(subroots)) for i, path in enumerate(paths)}
        subroots.append(subroot)
    root, tops = plain_tree(subroots)
    expected = {}
    for i, part, leaf, node in rows:
        subroot, path, place = below[i, part]
        path = path + tops[place]
        proof = sha("".join(a + b for a, b in path))
        for a, b in path:
            node = sha(a + node + b)
        expected[i, leaf] = (subroot, root, proof, node)
    records = spark.createDataFrame(rows, "id bigint, part string, leaf string, present string").repartition(5)
    got = merkle_manifest.manifest(records, height).collect()
    assert len(got) == len(rows)
    assert {(r.id, r.leaf): (r.subroot, r.root, r.proof_sha256, r.folded_root) for r in got} == expected


def test_manifest_of_documents(spark, docs, nothing):
    rows = docs.select(F.col("doc_id").alias("id"), F.col("lang").alias("part"), merkle_manifest.leaf_hash(
        [F.col("doc_id"), F.col("source"), F.col("text")]).alias("leaf"))
    got = merkle_manifest.manifest(rows.withColumn("present", F.col("leaf"))).collect()
    assert len(got) == len(made_up_documents()) and len({r.root for r in got}) == 1 and all(r.folded_root == r.root for r in got)
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    assert {r.leaf for r in got} == {sha(field(r[0]) + field(r[3]) + field(r[1])) for r in made_up_documents()}
    empty = nothing.select(F.col("doc_id").alias("id"), "part", F.col("text").alias("leaf"), F.col("text").alias("present"))
    assert merkle_manifest.manifest(empty).count() == 0


# --- secrets

def checked_token(prefix, body):
    """A token made up for the test, with a checksum that holds."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = secret_scan.BASE62[digit] + digits
    return prefix + body + digits


GITHUB = checked_token("ghp_", "made0up0for0the0test0000000000")
NPM = checked_token("npm_", "made0up0for0the0test1111111111")
# All credentials below are made up for the test.
SECRET_TEXTS = [
    None, "", "no secret: here", 'PassWord = "abcdefgh"', "token=password=abcdefgh", "token: short", "api_key:'12345678' apikey=x",
    "ſecret=abcdefgh secret=abcdefgh", "AKIA" + "A" * 12, "AKIA" + "A" * 11, "xAKIAAKIAAKIAAKIA1", "akia" + "A" * 20,
    "ab" * 16, "AB" * 16, "F" + "ab" * 16 + "G", "é İ " + "0123" * 8 + " " + "ab" * 15, "secret=" + "ab" * 20, f"x {GITHUB} {NPM}",
    GITHUB[:-1] + ("0" if GITHUB[-1] != "0" else "1"), GITHUB + "x", "token" + " " * 50_000 + "x", "face " * 20_000 + "ab" * 16,
    "Passwd:  " + "x" * 9 + " SECRET'='abc.def-ghi'",
]


def plain_spans(text):
    """The three plain kinds, by running each pattern over the whole text."""
    patterns = [
        ("assign", r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 1, 8),
        ("access", r"AKIA[A-Z0-9]+", 0, 0, 16), ("hex", r"[0-9a-f]+", 0, 0, 32)]
    return sorted(
        (m.start(), i, kind, m.end()) for i, (kind, p, flags, group, size) in enumerate(patterns)
        for m in re.finditer(p, text, flags) if len(m[group]) >= size)


def test_secrets_equal_full_searches(spark):
    rows = [(i, t, "clash") for i, t in enumerate(SECRET_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, secrets string").repartition(3)
    got = {r.doc_id: [(s.start, s.kind, s.end) for s in r.secrets] for r in secret_scan.find_secrets(docs).collect()}
    plain = {i: [s for s in spans if s[1] in secret_scan.PLAIN_KINDS] for i, spans in got.items()}
    assert plain == {i: [(a, kind, b) for a, _, kind, b in plain_spans(t or "")] for i, t, _ in rows}
    assert sum(map(len, plain.values())) == 14
    checked = {SECRET_TEXTS[i][a:b] for i, spans in got.items() for a, kind, b in spans if kind in ("github", "npm")}
    assert checked == {GITHUB, NPM}
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0


def test_masked_texts_hold_no_secret(spark):
    rows = [(i, t, "kept") for i, t in enumerate(SECRET_TEXTS)]
    masked = secret_scan.mask_secrets(spark.createDataFrame(rows, "doc_id int, text string, source string"))
    assert masked.columns == ["doc_id", "text", "source"]
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[0] is None and texts[2] == SECRET_TEXTS[2] and texts[17] == "x [secret] [secret]"
    assert texts[16] == "[secret]" and texts[14] == "F[secret]G"
    assert all(not plain_spans(t or "") for t in texts.values())


def test_scan_report_of_a_folder(spark, tmp_path):
    rows = [(i, t) for i, t in enumerate(SECRET_TEXTS)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in secret_scan.secret_scan_job(spark, str(tmp_path)).collect()}
    for i, text in rows:
        spans = plain_spans(text or "")
        listed = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in spans)
        counts = [sum(s[2] == kind for s in spans) for kind in ("assign", "access", "hex")]
        assert [got[i].n_assign, got[i].n_access, got[i].n_hex, got[i].base_sha256] == [*counts, sha(listed)]
    assert got[17].spans == f"github:2:{2 + len(GITHUB)},npm:{3 + len(GITHUB)}:{3 + len(GITHUB) + len(NPM)}"
