"""End-to-end tests for the corpus pipeline. All documents, including insults and addresses, are synthetic."""

from collections import Counter

import corpus_pipeline
from pipeworks.llm.frames import stored
from pipeworks.llm.tables import SCHEMAS
from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)


def test_each_stage_transforms_previous_stage_output(spark, table, tmp_path):
    texts = {
        doc_id: generate_text(80, doc_id) + " idiot" * (doc_id < 10)
        for doc_id in range(40)
    }
    texts |= {
        40: texts[20],
        41: f"{texts[21]} more",
        42: "Write to a@b.example now",
        43: None,
        44: "",
    }
    texts |= {45: generate_text(30_000, 45), None: "no id"}
    rows = [
        (doc_id, text, None, "ab"[len(text) % 2] if text else None, -1)
        for doc_id, text in texts.items()
    ]
    table(SCHEMAS["labels"], *((n, int(n < 10)) for n in range(2, 40))).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    docs_df = with_conflicting_columns(table(SCHEMAS["documents"], *rows, rows[30]))
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs_df
        docs_df = stored(stage(spark, docs_df, str(tmp_path)))
        results[name] = docs_df.collect()
        assert (
            name == "packing"
            or docs_df.dtypes == input_df.dtypes
            and preserves_conflicting_columns(results[name])
        )

    id_counts = {
        name: Counter(row.doc_id for row in result) for name, result in results.items()
    }
    assert id_counts["toxicity"] == Counter([*range(10, 46), None, 30])
    assert (
        id_counts["near_dedup"]
        == id_counts["pii"]
        == Counter([*range(10, 40), 42, 43, 45, None])
    )
    changed = [
        (row.text, row.n_chars)
        for row in results["pii"]
        if (row.text, row.n_chars) != (texts[row.doc_id], -1)
    ]
    assert changed == [("Write to [EMAIL] now", 20)]
    assert max(id_counts["mixing"].values()) == 2
    assert (
        Counter(row.doc_id for row in results["packing"] if row.start == 0)
        == id_counts["mixing"]
    )


def test_empty_input_returns_no_rows(spark, table, tmp_path):
    for name in ("documents", "labels"):
        table(SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
