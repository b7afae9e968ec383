"""Conversation repair, archives and whitening against plain versions of themselves, on small made-up rows that include
NULLs, repeated rows and columns named like the operators' own."""

import glob
import gzip
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest

from claimlens.llm import conversation_repair, queries, warc, whitening

RANDOM = random.Random(11)


# ---------------------------------------------------------------- conversations

def faults_of(rows):
    """b(lank), d(uplicate), t(runcated) or nothing, for rows of (role, text)."""
    seen, found = set(), []
    for role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")
        found.append("b" if not end else "d" if (role, text) in seen else "t" if end[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest_repair(rows):
    """Every edit of every row, with up to two insertions anywhere."""
    best, faults = None, faults_of(rows)
    gaps = list(itertools.chain.from_iterable(itertools.combinations_with_replacement(range(len(rows) + 1), n) for n in range(3)))
    options = ["D" if f in ("b", "d") else "DKua" for f in faults]
    for edits in itertools.product(*options):
        for places in gaps:
            for inserted in itertools.product("ua", repeat=len(places)):
                cost, audit, turns = 5 * len(places), "", []
                for at in range(len(rows) + 1):
                    new = [x for x, place in zip(inserted, places) if place == at]
                    audit += "I" * len(new)
                    turns += [(x, "") for x in new]
                    if at < len(rows):
                        edit, (role, text) = edits[at], rows[at]
                        audit += "R" if edit in "ua" else edit
                        cost += {"D": 2, "K": 0}.get(edit, 1) + (5 if faults[at] == "t" and edit != "D" else 0)
                        if edit != "D":
                            turns.append((role if edit == "K" else edit, text))
                if re.fullmatch("(s?(ua)+)?", "".join(x[0][:1] or "-" for x in turns)) and (best is None or (cost, audit) < best[:2]):
                    best = (cost, audit, turns)
    return best


def made_up_conversations():
    roles, texts = ["user", "assistant", "system", "tool", ""], ["Yes.", "No!", "Why?", "half a", " \n", "", "Good. "]
    return [[(RANDOM.choices(roles, [5, 5, 2, 1, 1])[0], RANDOM.choice(texts)) for _ in range(RANDOM.randint(1, 4))] for _ in range(120)]


@pytest.mark.parametrize("piece", [50_000, 2])
def test_cheapest_repair_of_all(spark, piece):
    conversations = made_up_conversations()
    rows = [(c, t, role or None, text or None, "own") for c, turns in enumerate(conversations) for t, (role, text) in enumerate(turns)]
    RANDOM.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string")
    figures, repaired = conversation_repair.repair_conversations(table, piece)
    found = {r["conv_id"]: r for r in figures.collect()}
    turns = {c: [] for c in found}
    for row in repaired.orderBy("conv_id", "place").collect():
        assert row["place"] == len(turns[row["conv_id"]])
        turns[row["conv_id"]].append((row["role"], row["text"]))
    for c, given in enumerate(conversations):
        cost, audit, want = cheapest_repair(given)
        assert (found[c]["cost"], found[c]["audit"]) == (cost, audit), given
        assert turns[c] == [({"u": "user", "a": "assistant"}.get(role, role), text) for role, text in want]
        assert [found[c][name] for name in ("blank", "duplicate", "truncated")] == [faults_of(given).count(f) for f in "bdt"]


def test_long_conversation_with_repeats_and_null_turns(spark):
    rows = [("x", t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.") for t in range(0, 900) if t not in (7, 8)]
    rows += [("x", 3, "assistant", "Turn 3.")] * 300 + [("x", None, "system", "Rules.")] + [(None, 1, "user", "Alone.")]
    table = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    found = {r["conv_id"]: r for r in queries.conversation_repairs(table).collect()}
    row = found["x"]
    assert (row["gaps"], row["blank"], row["duplicate"], row["truncated"], row["cost"]) == (2, 0, 300, 0, 600)
    assert row["audit"] == "K" * 5 + "D" * 300 + "K" * 894
    lines = ["system:Rules."] + [f"{'user' if t % 2 == 0 else 'assistant'}:Turn {t}." for t in range(900) if t not in (7, 8)]
    assert row["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert (found[None]["audit"], found[None]["repaired_sha256"]) == ("D", hashlib.sha256(b"").hexdigest())


def test_no_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert queries.conversation_repairs(table).collect() == []


# ---------------------------------------------------------------- archives

def pages(spark, rows):
    return spark.createDataFrame([(*row, "own") for row in rows], "page_id long, url string, html string, key string")


def test_archives_round_trip(spark, tmp_path):
    long, other = "<p>é long page</p>" * 90, "x" * 1000
    rows = [(1, "http://a.example/ü b?q=%20", long), (2, None, long), (3, "http://c.example", "short"), (4, "", "short"), (5, "u", None),
            (6, "u", ""), (7, "v\r\nWARC-Type: response", other), (9, "w", long), (8, "w", other[:-1]), (9, "v", "a\r\n\r\nWARC/1.1\r\n"), (None, "w", long)]
    warc.write_archives(pages(spark, rows), f"{tmp_path}/a")
    found = {(r["key"], r["payload_bytes"]): r for r in warc.read_archives(spark, f"{tmp_path}/a").collect()}
    assert len(found) == 10
    for key, url, html in rows[:-1]:
        data = (html or "").encode()
        row = found[str(key), len(data)]
        assert row["payload_digest"] == hashlib.sha1(data).hexdigest()
        assert (row["record_type"], row["refers_to"]) == (("revisit", "9") if key in (1, 2) else ("response", None))
        assert row["payload"] == (None if key in (1, 2) else data)
        assert row["uri"] == {1: "http://a.example/%C3%BC%20b?q=%20", 7: "v%0D%0AWARC-Type:%20response"}.get(key, url)


def test_archives_are_the_same_each_time(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "SHARD_BYTES", 20_000)
    rows = [(n, f"http://a.example/{n}", f"{n} " * 300) for n in range(300)]
    contents = []
    for name, parts in (("a", 2), ("b", 7)):
        RANDOM.shuffle(rows)
        warc.write_archives(pages(spark, rows).repartition(parts), f"{tmp_path}/{name}", file_bytes=3_000)
        files = sorted(glob.glob(f"{tmp_path}/{name}/*.warc.gz"))
        assert not glob.glob(f"{tmp_path}/{name}/.*.warc.gz-*")
        contents.append([(os.path.basename(f), open(f, "rb").read()) for f in files])
    assert contents[0] == contents[1] and len({f[:12] for f, _ in contents[0]}) > 5 and len(contents[0]) > 12
    names = re.findall(rb"WARC-Record-ID: <urn:record:(\d+)>", b"".join(gzip.decompress(data) for _, data in contents[0]))
    assert [int(n) for n in names] == list(range(300))
    assert warc.read_archives(spark, f"{tmp_path}/a").count() == 300
    open(f"{tmp_path}/a/pages-999999-000000.warc.gz", "wb").write(b"left by a task that was stopped")
    assert warc.read_archives(spark, f"{tmp_path}/a").count() == 300


def test_no_pages(spark, tmp_path):
    warc.write_archives(pages(spark, []), f"{tmp_path}/a")
    assert warc.read_archives(spark, f"{tmp_path}/a").count() == 0


# ---------------------------------------------------------------- whitening

def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "own") for i, v in enumerate(rows)], "vec_id long, embedding array<float>, x string")


def test_whitening_equals_eigenvectors(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 3)  # sums in several steps
    numbers = np.random.default_rng(2)
    given = (numbers.normal(size=(400, 12)) * np.linspace(3, 1, 12)).astype("f4")
    odd = [None, [], [1.0] * 5, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [None] + [0.0] * 11]
    rows, fitted = whitening.whiten_table(vectors(spark, given.tolist() + odd + given[:20].tolist()), 5)
    x = np.floor(1024 * np.concatenate([given, given[:20]]).astype(float)).astype(int) + 100_000
    apart = x - x.mean(0)
    values, turned = np.linalg.eigh(apart.T @ apart / len(x))
    assert fitted.rows == 420 and (fitted.sums == x.sum(0)).all()
    np.testing.assert_allclose(fitted.deviations ** 2, values[::-1][:5], rtol=1e-12)
    np.testing.assert_allclose(np.abs((fitted.directions * turned.T[::-1][:5]).sum(1)), 1, rtol=1e-12)
    np.testing.assert_allclose(fitted.explained, values[::-1][:5] / values.sum(), rtol=1e-12)
    found = {r["vec_id"]: r for r in rows.collect()}
    assert set(found) == set(range(426)) - set(range(400, 406))
    want = apart @ (fitted.directions / fitted.deviations[:, None]).T
    for at, row in enumerate(found[k] for k in sorted(found)):
        np.testing.assert_allclose(row["whitened"], want[at], atol=1e-10)
        assert row["deviation"] == int(((420 * x[at] - x.sum(0)) ** 2).sum())
    assert whitening.identity_error(rows, 5) < 1e-12


def test_whitening_with_equal_and_missing_deviations(spark):
    corners = [[float(s) for s in signs] + [5.0, 0.0] for signs in itertools.product((-1, 1), repeat=4)]
    rows, fitted = whitening.whiten_table(vectors(spark, corners))
    np.testing.assert_allclose(fitted.explained, [0.25] * 4)  # four equal ones, and two directions without any deviation
    assert whitening.identity_error(rows, 4) < 1e-12
    for alike in ([[1.0, 2.0]] * 3, [None], []):
        rows, fitted = whitening.whiten_table(vectors(spark, alike))
        assert len(fitted.explained) == 0 and [r["whitened"] for r in rows.collect()] == [[]] * (len(alike) if alike != [None] else 0)
