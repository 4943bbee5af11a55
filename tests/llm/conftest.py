from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, id string, text_key int, kept int, slot int, n_lines int, _key int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds documents from (doc_id, text) pairs, with extra columns whose names the jobs use themselves."""

    def make(rows, parts=3):
        full = [(i, t, "xx", "x", 1, 2, 3, 4, 5) for i, t in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(parts)

    return make


@pytest.fixture(scope="session")
def corpus():
    """Made-up texts: random words with shared passages, near copies, repeated rows, nulls, empty,
    blank, very short and very long texts, a null id and characters of one to four bytes."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeéß日🙂", k=rng.randint(1, 6))) for _ in range(400)]

    def prose(n):
        return "".join(w + rng.choice([" ", " ", " ", " ", " ", "\n", "  ", ". "]) for w in rng.choices(vocabulary, k=n))

    passages = [prose(n) for n in (60, 80, 150)]
    rows = [(i, prose(rng.randint(1, 150))) for i in range(10, 40)]
    for i in range(40, 70):
        parts = [prose(rng.randint(0, 40)), rng.choice(passages), prose(rng.randint(0, 40)), rng.choice(passages)]
        rows.append((i, "".join(parts)))
    copied = rows[5][1] + rows[6][1] + passages[2]
    rows += [(70, copied), (71, copied), (72, copied.replace(copied.split()[40], "changed", 1)), (9, copied + " more")]
    rows += [(80, None), (81, ""), (82, "   \n\t "), (83, "word"), (84, "word"), (85, "a b c"), (86, "la " * 3000), (None, passages[0])]
    rows += [(90, prose(30_000)), (91, passages[1]), (91, passages[1]), (-5, passages[1] + prose(5))]
    return rows


def unique_ids(rows):
    """The rows with an id, each id once."""
    return sorted({i: t for i, t in rows if i is not None}.items())
