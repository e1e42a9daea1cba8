"""Unoptimized pure-Python reference implementations of the text operators, and synthetic test data."""

import random
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Synthetic edge cases: empty or blank text, irregular whitespace, non-ASCII text and strings resembling special tokens.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "  ",
        "\n",
        "\t\r\n\v\f",
        "a",
        "a ",
        " a",
        "a  b   c    ",
        "a \n b\n\n\nc \r\n",
        "\x00 \x00a",
    ),
    *("▁", "a▁ b ▁▁ c▁", "x\xa0 \xa0y  z　 w\x85 v \x1c u", "naïve İstanbul ẞ ﬁn é"),
    *("日本語 の 文。二つ目", "🙂 🙂🙂 👩‍🔬", "это  все с "),
    *(
        "<s> </s> <unk> <0x41>",
        "one <|endoftext|> two\n <|endoftext|>",
        "it 's it's 'll",
        "12 345.6 -7",
    ),
    *(
        "#*$%&|<> !!",
        "same\nsame\n \n \nsame\nSame",
        "go go go go go go go",
        " " * 40 + "far",
        "x" * 3000,
    ),
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ba ke lo mi nu ra se ti vo zu"
) -> str:
    """Generate random pseudo-words separated by spaces, punctuation and line breaks."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = (
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1])[0] for word in words
    ).strip()


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = WORD.findall((text or "").translate(_LOWER))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def find_duplicate_clusters(texts: dict[int, str | None]) -> dict[int, int]:
    """Map each document to the minimum ID in its connected component, comparing all pairs that share a shingle."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    parents = {doc_id: doc_id for doc_id in texts}
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        if 100 * intersection_size >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
        ):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parents[max_root] = min_root
    return {doc_id: find_root(doc_id) for doc_id in texts}


def compute_text_statistics(text: str | None) -> dict[str, int]:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + k
                for start, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for k in range(3)
            }
        ),
    }
