import os
import random

from tokenizers import Tokenizer

from ledgerlens.llm.sequence_packing import OpenBins, text_encoder


def test_both_encoders_give_the_vocabularys_ids():
    folder = os.environ["TOKENIZER_DIR"]
    encode = text_encoder(folder)
    exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rng = random.Random(3)
    letters = [chr(c) for c in [*range(32, 127), *range(0xC0, 0x180)]] + [" ", "\n", "\t", "\r"] * 20
    # made-up texts: random letters, other scripts, a special token and long runs
    texts = ["".join(rng.choices(letters, k=300)) for _ in range(300)]
    texts += ["", " ", "a" * 3000, " " * 2500 + "x", "text <|endoftext|> more", "日本語 текст\u0085 x", "it's  we'll\n\n  go"]
    for text in texts:
        assert encode(text) == exact.encode(text, add_special_tokens=False).ids


def test_open_bins_never_overfill_and_leave_no_gaps():
    bins, rng, filled = OpenBins(100, 5), random.Random(1), {}
    for _ in range(2000):
        length = rng.randint(1, 100)
        number, offset = bins.put(length)
        assert offset == filled.get(number, 0)
        filled[number] = offset + length
        assert filled[number] <= 100 and bins.open <= 5
    assert len(filled) == bins.made
