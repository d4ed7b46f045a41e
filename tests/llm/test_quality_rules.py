"""Quality figures against plain Python, and common lines of a host."""

from __future__ import annotations

import random
import re

from shelterstar.llm import quality_rules as qr

SCHEMA = "doc_id long, text string, source string, n_chars long, kept string"


def figures(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs: dict[tuple[str, ...], list[int]] = {}
    for k in range(len(words) - 4):
        runs.setdefault(tuple(words[k : k + 5]), []).append(k)
    repeated = {k + j for at in runs.values() if len(at) > 1 for k in at for j in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_figures_equal_plain_counts(spark):
    draw = random.Random(1)
    texts = [None, "", " \x0b\n ", "a b c d e", "a b c d e a b c d e", "x " * 5000, "é|é <b>\nsame\nsame\n same\n\n\n", "a b \x1fc\x0cd"]
    texts += ["".join(draw.choices(["a ", "b ", "c\n", "d#\t", "ü "], k=draw.randrange(60))) for _ in range(150)]
    rows = [(k, t, None, None, "x") for k, t in enumerate(texts)]
    got = qr.judged(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(texts)
    for r in got:
        want = figures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, texts[r.doc_id]
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])


def own_text(k: int, words: int = 30) -> str:
    letters = str(k).translate(str.maketrans("0123456789", "abcdefghij"))
    return " ".join(f"own-{letters}-{'x' * j}" for j in range(words))


def test_common_lines_go_and_depleted_documents_with_them(spark):
    notice = "All rights of this site are reserved by its owners"
    copied = "\n".join([own_text(9000), own_text(9001)])
    rows = [(k, f"{own_text(k)}\n{notice.upper()}  ", "a", 0, None) for k in range(40)]
    rows += [(100, f"few words of its own\n{notice}", "a", 0, None), (101, f"{own_text(101)}\n{notice}", "b", 0, None)]
    rows += [(200 + k, copied, "a", 0, None) for k in range(50)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r.doc_id: r for r in qr.clean_documents(docs, max_documents=30).collect()}
    assert set(kept) == {r[0] for r in rows} - {100}
    assert kept[3].text == own_text(3) and kept[3].n_chars == len(own_text(3))
    assert kept[101].text.endswith(notice)  # common on another host only
    assert kept[210].text == copied  # copies of one document do not make its lines common


def test_one_of_many_versions_of_a_document_stays_whole(spark):
    notice = "All rights of this site are reserved by its owners"
    lines = [own_text(700 + k, 12) for k in range(15)]
    versions = [(k, "\n".join([*lines[:7], f"version {own_text(k, 3)}", *lines[7:]]), "a", 0, None) for k in range(40)]
    others = [(100 + k, f"{own_text(100 + k)}\n{notice}", "a", 0, None) for k in range(40)]
    menus = [(200 + k, "\n".join([*(f"menu {own_text(900 + j, 3)}" for j in range(20)), own_text(k, 2)]), "a", 0, None) for k in range(40)]
    docs = spark.createDataFrame([*versions, versions[0], *others, *menus], SCHEMA)
    kept = [(r.doc_id, r.text) for r in qr.clean_documents(docs, max_documents=30).collect()]
    assert sorted(kept) == sorted([versions[0][:2]] * 2 + [(r[0], r[1].removesuffix(f"\n{notice}")) for r in others])


def test_documents_that_share_many_lines_are_still_distinct(spark):
    shared = [f"shared {own_text(5000 + k, 4)}" for k in range(20)]
    rows = [(k, "\n".join([*shared, own_text(k)]), "a", 0, None) for k in range(60)]
    rows += [(100 + k, "\n".join([shared[0], *(f"short {own_text(100 + k, 1)}{'y' * j}" for j in range(9))]), "b", 0, None) for k in range(40)]
    kept = {r.doc_id: r.text for r in qr.clean_documents(spark.createDataFrame(rows, SCHEMA), max_documents=30).collect()}
    assert kept == {k: text.split("\n", 20 if k < 100 else 1)[-1] for k, text, *_ in rows}


def test_short_lines_of_most_documents_go(spark):
    menu = ["Log in", "Share this page", "Terms of use", "About us", "}"]
    rows = [(k, "\n".join([*menu, own_text(k), *(["Thank you"] if k % 12 == 0 else [])]), "a", 0, None) for k in range(400)]
    rows += [(1000 + k, "\n".join([*menu, f"only {own_text(k, 1)}"]), "a", 0, None) for k in range(3)]
    kept = {r.doc_id: r.text for r in qr.clean_documents(spark.createDataFrame(rows, SCHEMA), max_documents=30).collect()}
    assert kept == {k: "\n".join(text.split("\n")[4:]) for k, text, *_ in rows if k < 1000}


def test_no_rows_and_repeated_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert qr.clean_documents(docs).count() == 0 and qr.clean_documents(docs).columns == docs.columns
    row = (None, own_text(1), None, None, None)
    assert qr.clean_documents(spark.createDataFrame([row, row], SCHEMA)).count() == 2
