"""Small synthetic corpora with edge cases, duplicates, near-duplicates and shared passages."""

import random

SCHEMA = "doc_id long, text string"
# Names that the operators use for intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    *"block others row node n_rows share identity text_hash group".split(),
    "a.b c",
]
_SYLLABLES = "an er in on the ti es re ou é ñ ß 字".split()


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate random words with punctuation and line breaks."""
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=n_words)
    return (
        "".join(word + sep for word, sep in zip(words, separators, strict=True)).rstrip(
            " ,.\n"
        )
        + "."
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with up to `n_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blanks, duplicates, unusual characters, and long texts and words."""
    rng = random.Random(1)
    text = generate_text(rng, 80)
    other_text = generate_text(rng, 80)
    return [
        (-5, text),
        (-4, None),
        (-3, ""),
        (-2, " \t\n\v\f\r "),
        (None, None),
        (None, text),
        (None, generate_text(rng, 60)),
        (2**62, other_text),
        (2**62, other_text),
        (2**62, generate_text(rng, 70)),
        (10**6, "One"),
        (10**6 + 1, "one"),
        (10**6 + 2, "two words \x00 \x1c\x85 É é    　　  x 👍🏽 <|endoftext|> it's"),
        (10**6 + 3, "spam " * 300),
        (10**6 + 4, "a" * 3000),
        (10**6 + 5, "a" * 70 + " ab" * 200),
        (10**6 + 6, generate_text(rng, 20_000) + "\n" + text),
    ]


def generate_corpus_with_duplicates(seed: int = 0, size: int = 150) -> list[tuple]:
    """Generate unique, duplicate, near-duplicate and shared-passage texts with shuffled ids."""
    rng = random.Random(seed)
    shared_passage = generate_text(rng, 60)
    frequent_text = generate_text(rng, 120)
    texts = [frequent_text]
    while len(texts) < size:
        new_text = generate_text(rng, rng.randint(1, 150))
        existing_text = rng.choice(texts)
        offset = rng.randrange(len(existing_text))
        texts += rng.choices(
            [
                new_text,
                existing_text,
                replace_random_words(rng, existing_text, rng.randint(1, 3)),
                replace_random_words(rng, frequent_text, rng.randint(0, 3)),
                f"{new_text} {shared_passage} {generate_text(rng, 9)}",
                f"{existing_text[offset:]}  {new_text}\n{new_text}",
            ]
        )
    return list(zip(rng.sample(range(size), size), texts, strict=True))
