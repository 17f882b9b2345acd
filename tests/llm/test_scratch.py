from tillhouse.llm.scratch import ScratchSpace, stored
from tillhouse.session import with_settings


def test_cleans_up_intermediate_tables_and_preserves_result(spark, tmp_path):
    def count_tables():
        return len({file.parent for file in tmp_path.rglob("*.parquet")})

    (tmp_path / "foreign").write_text("not made by the library")
    with with_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with with_settings(
            spark, {"spark.checkpoint.dir": str(tmp_path)}
        ), ScratchSpace(spark) as scratch:
            df = spark.range(10)
            for lower_bound in range(3):
                df = scratch.successor(df.filter(f"id > {lower_bound}"))
                assert count_tables() == 1
            result_df = stored(df)
    assert (
        result_df.count() == 7
        and count_tables() == 1
        and (tmp_path / "foreign").exists()
    )
