"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from rankmill.llm.queries import WORD_TOKENIZER
from rankmill.llm.tables import read_table
from rankmill.runtime.scratch import materialize
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    assert_rows_equal,
    replace_random_words,
    load_reference_tokenizer,
    make_edge_case_rows,
    prose,
)
from tests.llm.test_tokenizing import get_reference_token_ids
from tests.llm.test_toxicity import abusive


def write_input_tables(data_dir, rows, labels, benchmark_items):
    def write(name, rows, **column_types):
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")

    extra_column_types = dict.fromkeys(
        ["lang", "source", *CONFLICTING_COLUMN_NAMES], pa.string()
    )
    document_rows = [
        (doc_id, text, None if text is None else len(text), "en")
        for doc_id, text in rows
    ]
    write(
        "documents",
        document_rows,
        doc_id=pa.int64(),
        text=pa.string(),
        n_chars=pa.int64(),
        **extra_column_types,
    )
    write("labels", labels, doc_id=pa.int64(), toxic=pa.int32())
    write("benchmark", benchmark_items, item_id=pa.int64(), text=pa.string())
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    load_reference_tokenizer(WORD_TOKENIZER)
    passage = prose(2001, 60)
    question = prose(2002, 14)
    clean_rows = (
        make_edge_case_rows()
        + [(n, prose(n, 90)) for n in range(1000, 1200)]
        + [(2000, f"{prose(2003, 90)}[{passage}]")]
    )
    toxic_rows = [(n, abusive(n, 90)) for n in range(1200, 1260)]
    duplicate_rows = [
        (2001, prose(1000, 90)),
        (2002, replace_random_words(prose(1001, 90), 0, 1)),
    ]
    repeated_passage_row = (2003, f"{prose(2004, 90)}({passage})")
    trimmed_row = (2003, f"{prose(2004, 90)}()")
    contaminated_row = (2004, f"{prose(2005, 50)} {question}")
    labels = [(n, int(n >= 1200)) for n in range(1000, 1250)]
    data_dir = write_input_tables(
        tmp_path,
        [
            *clean_rows,
            *toxic_rows,
            *duplicate_rows,
            repeated_passage_row,
            contaminated_row,
        ],
        labels,
        [(1, question)],
    )

    remaining_rows_by_stage = [
        [*duplicate_rows, repeated_passage_row, contaminated_row],
        [repeated_passage_row, contaminated_row],
        [trimmed_row, contaminated_row],
        [trimmed_row],
    ]
    docs_df = original_df = read_table(spark, data_dir, "documents")
    for (_, stage), remaining_rows in zip(
        corpus_pipeline.STAGES, remaining_rows_by_stage
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == original_df.dtypes
        expected = [
            (doc_id, text, None if text is None else len(text), "en")
            for doc_id, text in clean_rows + remaining_rows
        ]
        assert_rows_equal(docs_df.select("doc_id", "text", "n_chars", "lang"), expected)
    tokenized_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert_rows_equal(
        tokenized_df,
        [
            (doc_id, len(ids), ids)
            for doc_id, ids in get_reference_token_ids(
                WORD_TOKENIZER, [*clean_rows, trimmed_row]
            )
        ],
    )


def test_empty_tables(spark, tmp_path):
    load_reference_tokenizer(WORD_TOKENIZER)
    result = corpus_pipeline.run(spark, write_input_tables(tmp_path, [], [], []))
    assert result.columns == ["doc_id", "n_tokens", "ids"] and result.count() == 0
