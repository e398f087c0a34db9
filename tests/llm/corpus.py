"""Helpers for generating small test corpora. All text is synthetic."""

import random
import re

DOCS_SCHEMA = "doc_id long, text string"


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng,
    num_words,
    syllables=("ta", "ro", "mé", "lin", "su", "ka", "ñe", "or", "ü", "pe"),
):
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def generate_repetitive_corpus(seed, num_docs=90):
    """Generate unique texts, exact and near duplicates, repeated passages and edge-case rows."""
    rng = random.Random(seed)
    passages = [generate_text(rng, size) for size in (6, 12, 21, 40, 70)]
    texts = [
        None,
        "",
        " \n\t ",
        "one",
        "a" * 300,
        "a" * 120,
        "la " * 21,
        "la di " * 60,
        "\0" * 70,
    ]
    texts += [
        "\0" * 55,
        "語" * 40 + "本",
        "誤" + "語" * 40 + "末",
        "ONE",
        "one two",
        "One\ttwo",
    ]
    while len(texts) < num_docs:
        base_text = rng.choice(texts[-15:]) or "none"
        parts = [
            generate_text(rng, rng.randint(0, 50)),
            rng.choice(passages),
            generate_text(rng, rng.randint(0, 9)),
        ]
        texts += rng.choice(
            [
                [generate_text(rng, rng.randint(1, 150))],
                [base_text],
                [apply_random_edits(rng, base_text, rng.randint(1, 3))],
                [base_text.replace(" ", "\n ", 3)],
                [rng.choice(" \n").join(parts)],
                [" ".join(parts * 2)],
            ]
        )
    doc_ids = rng.sample(range(-20, 10 * num_docs), len(texts))
    rows = list(zip(doc_ids, texts))
    return rows + [
        rows[-1],
        rows[-2],
        (doc_ids[-3], texts[-9]),
        (None, texts[-4]),
        (None, None),
    ]


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
