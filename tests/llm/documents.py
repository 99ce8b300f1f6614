"""Small made-up documents: copies, near copies, shared passages, empty, null and odd texts."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, size int, row string, part int"


def made_up(n: int = 60, seed: int = 5) -> list[tuple]:
    """Texts of made-up words, with extra columns named like ones the operators use themselves."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéñ", k=rng.randint(1, 7))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=70))
    texts: list = []
    for i in range(n):
        own = rng.choices(words, k=rng.choice([3, 20, 120, 300]))
        if i % 5 == 1 and texts[-1]:
            own = texts[-1].split(" ")
            own[rng.randrange(len(own))] = "changed"
        text = " ".join(own)
        texts.append(f"{text}\n{passage} end" if i % 7 == 3 else text.title() if i % 11 == 5 else text)
    texts += [texts[0], texts[2], "", None, " \t\n", "a", "日本語 текст", "!!! 123", "x" * 5000, "ab " * 900]
    return [(i * 3, t, ["en", "fr", None][i % 3], ["b", "a", None, "ä"][i % 4], i, "r", i) for i, t in enumerate(texts)]
