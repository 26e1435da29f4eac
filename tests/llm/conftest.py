import random

import pytest

# Made-up texts: words of random letters, an edited copy, case variants and odd rows.
WORDS = ["".join(random.Random(i).choices("abcdefgh", k=2 + i % 6)) for i in range(600)]


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


def odd_texts() -> list[tuple[int | None, str | None]]:
    long = prose(1, 30_000)
    edited = prose(2, 100).split()
    edited[50] = "changed"
    return [(1, None), (2, ""), (3, "  \n"), (4, "One"), (5, "oNE"), (6, prose(2, 100)), (7, " ".join(edited)),
            (8, prose(2, 100).upper()), (9, long), (10, long + " end"), (11, "Été à Zürich 🙂 " + prose(3, 20)),
            (None, prose(4, 40)), (12, prose(5, 40)), (12, prose(5, 40)), (13, "x" * 70_000)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, "kept", 7) for i, t in odd_texts()]
    # ``score`` and ``matches`` clash with columns that operators add.
    return spark.createDataFrame(rows, "doc_id long, text string, score string, matches int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
