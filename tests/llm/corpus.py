"""Small test corpora. All texts, labels and insults are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.sources.frames import create_local_df

TABLE_SCHEMAS = {
    "documents": dict(
        doc_id="int64", text="utf8", lang="utf8", source="utf8", n_chars="int64"
    ),
    "labels": dict(doc_id="int64", quality="int32", toxic="int32"),
    "benchmark": dict(item_id="int64", text="string"),
    "embeddings": dict(vec_id="int64", embedding=pa.list_(pa.float32())),
}
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row key digest host page node score label length it lines places group a.b".split()
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "two words",
    "Émile 😀 é x\0y",
    "?!",
]
INSULTS = ["blockhead", "nitwit", "dunderhead"]
FOOTER = "All rights reserved by the example site."

_SYLLABLES = "ba ce di fo gu ka le mi no pu ra se ti vo zu é".split()


def generate_prose(seed: int, num_words: int = 80) -> str:
    rng = random.Random(seed)
    syllables = (rng.choices(_SYLLABLES, k=rng.randint(1, 3)) for _ in range(num_words))
    return " ".join(map("".join, syllables))


def replace_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace randomly chosen words with tokens unique to the seed and position."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), num_replacements):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def generate_low_quality_text(seed: int) -> str:
    words = generate_prose(seed).split()
    return [" | ".join(words), "!! ".join(words).upper(), f"{words[0]} " * 80][seed % 3]


def add_insults(text: str, seed: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def build_edge_case_corpus() -> dict[str, list[tuple]]:
    """Build a labelled corpus of high- and low-quality texts.

    Includes duplicates, boilerplate, benchmark contamination, and null or duplicate IDs.
    """
    texts, labels = [], []
    for doc_id in range(240):
        is_high_quality = doc_id % 5 > 0
        is_toxic = doc_id % 7 == 0
        text = (
            generate_prose(doc_id)
            if is_high_quality
            else generate_low_quality_text(doc_id)
        )
        text = add_insults(text, doc_id) if is_toxic else text
        texts.append((doc_id, text + f"\n\n  {FOOTER}\r" * (doc_id % 4 == 1)))
        labels.append((doc_id, int(is_high_quality), int(is_toxic)))
    labels += [(1, 1, 0), (2, 0, 1), (3, None, None), (None, 1, 1), (9_999, 1, 0)]

    benchmark_items = [
        (2, generate_prose(500, 30)),
        (10, generate_prose(500, 14)),
        (3, "Short, item"),
        (4, "solitary"),
    ]
    benchmark_items += [
        (5, None),
        (6, "..."),
        (None, generate_prose(501, 12)),
        benchmark_items[0],
    ]
    original = generate_prose(600, 300)
    edge_cases = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(
            replace_words(original, num_edits, num_edits)
            for num_edits in (0, 0, 1, 3, 40)
        ),
        original.upper().replace("É", "é"),
        f"{generate_prose(601)} {generate_prose(500, 30).title().replace('É', 'é')}. {generate_prose(602)}",
        f"{generate_prose(603)} a SHORT-item; solitary solitary {generate_prose(501, 11)}",
        f"{generate_prose(604)} {generate_prose(500, 9)}",
        "\n".join(generate_prose(700 + line, 10) for line in range(3_000)),
    ]
    texts += [
        *enumerate(edge_cases, 1_000),
        (None, generate_prose(605)),
        (None, original),
        (8, generate_prose(606)),
    ]
    texts += texts[6:7] * 2
    sources = ["big", "big", "big", "small", None]
    documents = [
        (doc_id, text, None, sources[i % 7 % 5], None if text is None else len(text))
        for i, (doc_id, text) in enumerate(texts)
    ]
    return {"documents": documents, "labels": labels, "benchmark": benchmark_items}


def write_corpus(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, columns in TABLE_SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, pa.schema(columns))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def create_documents_df(spark, texts: list[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of texts with IDs from 0 and ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        create_local_df(spark, enumerate(texts), "doc_id long, text string")
    )
