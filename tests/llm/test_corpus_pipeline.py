"""Each pipeline stage removes only the bad documents injected for that stage. All text is synthetic."""

import random

import corpus_pipeline
from feedwharf.scratch import get_scratch_dir
from feedwharf.session import run_concurrently
from tests.llm.support import generate_words, with_conflicting_columns
from tests.support.builders import create_df
from tests.support.compare import collect_sorted_values

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write_tables(spark, directory, docs, labels, benchmark):
    with_conflicting_columns(create_df(spark, docs, SCHEMA)).write.parquet(
        f"{directory}/documents.parquet"
    )
    create_df(spark, labels, "doc_id bigint, quality int, toxic int").write.parquet(
        f"{directory}/labels.parquet"
    )
    create_df(spark, benchmark, "item_id bigint, text string").write.parquet(
        f"{directory}/benchmark.parquet"
    )
    return str(directory)


def test_injected_documents_are_removed_at_expected_stages(spark, tmp_path):
    rng = random.Random(1)
    clean = {
        n: (" ".join(generate_words(rng, 150, lang)), lang)
        for n, lang in enumerate(60 * ["aa", "bb"])
    }
    clean[200] = " ".join(generate_words(rng, 30_000)), "aa"
    clean[201] = " ".join(generate_words(rng, 150)), None
    benchmark_text = " ".join(generate_words(rng, 20))
    injected_by_stage = {
        "quality": {
            301: (None, "aa"),
            302: ("", None),
            303: ("!! ".join(generate_words(rng, 99)).upper(), "aa"),
        },
        "language": {311: ("1 2 3", "numbers")},
        "near_duplicates": {321: clean[100], 322: (f"{clean[101][0]} ung", "bb")},
        "decontamination": {
            331: (" ".join([*generate_words(rng, 150), benchmark_text]), "aa")
        },
    }
    texts = clean | {
        doc_id: row
        for rows in injected_by_stage.values()
        for doc_id, row in rows.items()
    }
    docs = [
        (doc_id, *row, None, None)
        for doc_id, row in [*texts.items(), (110, clean[110]), (None, clean[111])]
    ]
    labels = [
        *((n, 1, None if n % 2 else 0) for n in range(40)),
        (303, 0, 0),
        (303, None, None),
        (303, 1, 1),
    ]
    batches_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, docs, labels, [(1, benchmark_text)])
    )

    for stage, removed in injected_by_stage.items():
        stage_df = spark.read.parquet(
            f"{get_scratch_dir(spark)}/feedwharf/corpus-*/{stage}"
        )
        texts = {doc_id: row for doc_id, row in texts.items() if doc_id not in removed}
        assert (tuple(stage_df.columns), collect_sorted_values(stage_df, "doc_id")) == (
            corpus_pipeline.DOCUMENT_COLUMNS,
            sorted(texts),
        )
    assert collect_sorted_values(
        batches_df.filter("token_offset = 0").dropna(), "doc_id"
    ) == sorted(clean)


def test_every_stage_handles_empty_tables(spark, tmp_path):
    input_dir = write_tables(spark, tmp_path, [], [], [])

    def count_output_rows(stage):
        session = spark.newSession()
        return stage(
            session, session.read.parquet(f"{input_dir}/documents.parquet"), input_dir
        ).count()

    assert run_concurrently(
        spark, count_output_rows, dict(corpus_pipeline.STAGES).values()
    ) == 5 * [0]
