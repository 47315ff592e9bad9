import random

import pytest

from salesmart.llm.decontamination import drop_contaminated, find_contamination
from salesmart.sources.frames import create_local_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def brute_force_overlap(
    text: str, items: list[str], window: int, max_mismatches: int
) -> tuple[set, list]:
    words = text.split()
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in enumerate(map(str.split, items)):
        for item_start in range(max(len(item) - window + 1, bool(item))):
            ngram = item[item_start : item_start + window]
            tolerance = min(max_mismatches, max(len(ngram) - 3, 0) // 3)
            for start in range(len(words) - len(ngram) + 1):
                if sum(a != b for a, b in zip(ngram, words[start:])) <= tolerance:
                    matched_positions.update(range(start, start + len(ngram)))
                    matched_item_ids.add(str(item_id))
    return matched_positions, sorted(matched_item_ids)


@pytest.mark.parametrize(
    ("window", "changes", "filter_bits"), [(6, 0, 6), (9, 2, 20), (2, 0, 20)]
)
def test_overlap_matches_brute_force_regardless_of_filter_saturation(
    spark, window, changes, filter_bits
):
    rng = random.Random(window)

    def generate_text(num_words: int) -> str:
        return " ".join(rng.choices("abcdz", [9, 9, 9, 9, 1], k=num_words))

    texts = [generate_text(rng.randrange(60)) for _ in range(150)]
    items = ["", "z z", *(generate_text(rng.randint(5, 16)) for _ in range(12))]
    benchmark_df = create_documents_df(spark, items).withColumnRenamed(
        "doc_id", "item_id"
    )
    contamination_df = find_contamination(
        create_documents_df(spark, texts), benchmark_df, window, changes, filter_bits
    )
    rows = contamination_df.orderBy("doc_id").collect()
    assert 0 < sum(row.n_hit > 0 for row in rows) < len(texts)
    for row, text in zip(rows, texts, strict=True):
        matched_positions = {
            i for span in row.spans for i in range(span.start, span.end)
        }
        assert (matched_positions, row.item_ids) == brute_force_overlap(
            text, items, window, changes
        )
        assert (row.n_words, row.n_hit) == (len(text.split()), len(matched_positions))


def test_drops_contaminated_rows_by_text_regardless_of_id(spark):
    contaminated = f"{generate_prose(1)} {generate_prose(2, 10)}"
    clean_rows = [
        (1, generate_prose(1)),
        (1, generate_prose(1)),
        (None, generate_prose(2, 9)),
        (2, None),
    ]
    df = create_local_df(
        spark,
        [*clean_rows, (1, contaminated), (None, contaminated)],
        "doc_id long, text string",
    )
    benchmark_df = create_local_df(
        spark, [(1, generate_prose(2, 30))], "item_id long, text string"
    )
    decontaminated_df = drop_contaminated(with_conflicting_columns(df), benchmark_df)
    assert_rows_equal(
        decontaminated_df, [(*row, *CONFLICTING_COLUMNS) for row in clean_rows]
    )
    assert_rows_equal(drop_contaminated(df, benchmark_df.limit(0)), df)
