import os
import random

import pytest

DOCS = "doc_id long, text string, source string, n_lines string, start string"


@pytest.fixture
def make_docs(spark):
    """Documents from (id, text) pairs, with extra columns whose names operators also use."""

    def make(rows):
        return spark.createDataFrame([(i, t, f"s{(i or 0) % 3}" if i != 4 else None, "x", "y") for i, t in rows], DOCS).repartition(3)

    return make


@pytest.fixture
def word_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture
def texts():
    """Invented texts with copies, near copies, shared passages and odd rows."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(400)]
    some = lambda n: " ".join(draw.choices(words, k=n))
    passage = some(40)
    rows = [some(draw.randint(1, 120)) for _ in range(30)]
    rows += [f"{some(10)}\n{passage}\n{some(5)}" for _ in range(8)]
    base = some(100).split()
    for _ in range(12):
        near = list(base)
        for _ in range(draw.randint(0, 3)):
            near[draw.randrange(100)] = draw.choice(words)
        rows.append(" ".join(near))
    rows += [rows[0], rows[0].replace(" ", "\n "), rows[1].upper(), "", None, "  \t\n", "one", "one two", "a" * 500, "ab" * 300, some(6000)]
    return list(enumerate(rows))
