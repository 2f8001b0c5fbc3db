"""Small document tables for the corpus operators; all texts are made up for the tests."""

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, start string, text_bytes int"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdeghilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(words))


def odd_texts() -> list[str | None]:
    rng = random.Random(7)
    passage, page = sentence(rng, 60), sentence(rng, 400)
    return [
        None, "", " ", "\n\n\t", "one", "one", "a b c", "word " * 40, "x" * 5000,
        passage, passage, sentence(rng, 30) + " " + passage + "\n" + sentence(rng, 30),
        passage.upper(), page, page + " end", "start " + page, page.replace(" ", "\n", 5),
        sentence(rng, 9000), "漢字 かな　交じり 文 x \x1c y", "<|endoftext|> a <|endoftext|>b",
        "\n".join([sentence(rng, 8)] * 3 + [sentence(rng, 9)]), "Ünïcode ß " * 20,
    ]


def frame(spark, texts, ids=None):
    """Documents with clashing extra columns."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, None, "s", None, "clash", 3) for i, t in zip(ids, texts)], SCHEMA)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Every odd text, repeated rows, a repeated id and NULL ids."""
    texts = odd_texts()
    ids = [*range(len(texts)), 13, 13, None, None, 4]
    return frame(spark, [*texts, texts[13], texts[13], texts[9], "no id", "another text of one id"], ids)


@pytest.fixture(scope="session")
def no_docs(spark):
    return frame(spark, [])


@pytest.fixture(scope="session")
def tokenizer_path():
    from visitlens.llm.token_counts import default_tokenizer

    return default_tokenizer()
