import corpus_pipeline
from tests.llm.corpus import make_df, generate_text, apply_word_edits, write_tables
from tests.support import collect_records
from tillhouse.llm.scratch import stored


def test_each_stage_drops_only_expected_documents(spark, tmp_path, rng):
    benchmark_text = generate_text(rng, 30)
    footer = generate_text(rng, 12)
    clean_texts = {
        doc_id: generate_text(rng, 200, "de" if doc_id % 2 else "en")
        for doc_id in range(20)
    }
    rows = [
        (doc_id, text, "de" if doc_id % 2 else "en", f"source {doc_id % 3}", len(text))
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        (20, None, "en"),
        (21, "", "en"),
        (22, "4711 ###", "de"),
        (23, f"{generate_text(rng, 30_000)}\n{footer}"),
        (24, f"{generate_text(rng, 50)}\n{footer} today", "en"),
        (25, clean_texts[0], "en"),
        (26, apply_word_edits(rng, clean_texts[2], 3), "en"),
        (
            27,
            f"{generate_text(rng, 100)} {apply_word_edits(rng, benchmark_text, 2)}",
            "en",
        ),
        (None, generate_text(rng, 40), "en"),
        rows[4],
    ]
    data_dir = write_tables(tmp_path, benchmark=[(1, benchmark_text)])

    docs_df, dropped_ids = make_df(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_ids_df, docs_df = docs_df.select("doc_id"), stored(
            stage(spark, docs_df, data_dir)
        )
        dropped_ids[name] = sorted(
            row.doc_id
            for row in input_ids_df.exceptAll(docs_df.select("doc_id")).collect()
        )
        assert docs_df.columns == corpus_pipeline.DOCUMENT_COLUMNS

    assert dropped_ids == {
        "language_id": [20, 21, 22],
        "line_dedup": [25],
        "near_dedup": [4, 26],
        "decontamination": [27],
    }
    docs_by_id = {record["doc_id"]: record for record in collect_records(docs_df)}
    assert all(
        docs_by_id[doc_id]["text"] == text for doc_id, text in clean_texts.items()
    )
    assert (
        docs_by_id[23]["lang"] == "en"
        and footer in docs_by_id[23]["text"]
        and footer not in docs_by_id[24]["text"]
    )
    assert all(
        record["n_chars"] == len(record["text"]) for record in docs_by_id.values()
    )
    mixture = collect_records(corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir))
    assert mixture and all(
        record["text"] == docs_by_id[record["doc_id"]]["text"] for record in mixture
    )


def test_language_id_drops_documents_matching_no_labelled_language(
    spark, tmp_path, rng
):
    rows = [
        (doc_id, generate_text(rng, 150, lang), lang)
        for doc_id, lang in enumerate(["de", "en", "fr"] * 10)
    ]
    trilingual = " ".join(generate_text(rng, 100, lang) for lang in ("de", "en", "fr"))
    with_quotation = f"{generate_text(rng, 200, 'de')} {generate_text(rng, 30, 'ru')}"
    rows += [
        (30, with_quotation),
        (31, trilingual),
        (32, generate_text(rng, 100, "ru")),
        (33, rng.randbytes(2000).hex()),
    ]
    filtered_df = corpus_pipeline.identify_languages(
        spark, make_df(spark, rows), str(tmp_path)
    )
    assert sorted(record["doc_id"] for record in collect_records(filtered_df)) == list(
        range(32)
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(tmp_path, documents=[], benchmark=[])
        ).collect()
        == []
    )
