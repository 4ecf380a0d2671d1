"""Sample texts and DataFrames for the corpus tests. All text is synthetic."""

import random
import re

from pyspark.sql.functions import lit

from reachcast.frames import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéñ"
]

# Names that the operators use for their own output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "score",
        "spans",
        "leaks",
        "kept",
        "rule",
        "row",
        "n_words",
        "size",
        "count",
        "node",
        "draw",
    ),
    *(
        "label",
        "digest",
        "removed",
        "word",
        "start",
        "number",
        "entry",
        "Blocked",
        "a.b",
        "key",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "a b c d",
    "É é x   \x1c \x85 \x00 \U0001f600\U0001f600 İ ß",
    "x" * 70_000,
    "again " * 300,
    "line\nline\n\nline \n \n \nline",
]


def generate_text(seed, n_words):
    """Generate random words, varied enough that different seeds share no word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return (text or "").encode().lower().decode()


def shingle_set(words, width=5):
    starts = range(max(len(words) - width + 1, 1))
    return {tuple(words[i : i + width]) for i in starts} if words else set()


def smallest_reachable(nodes, edges):
    """Map each node to the smallest node in its connected component using label propagation."""
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def make_documents_df(spark, texts, source=lambda doc_id: "web"):
    """Build a DataFrame from texts or ``(doc_id, text)`` pairs, adding conflicting columns."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    rows = [
        (i, text, None, source(i), None if text is None else len(text))
        for i, text in pairs
    ]
    return with_conflicting_columns(
        create_local_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)
    )


def with_conflicting_columns(df):
    names = (name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns)
    return df.withColumns(dict.fromkeys(names, lit("extra")))
