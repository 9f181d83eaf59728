import re
from importlib.resources import files


def test_readme_example_runs(spark, generated_dir, tmp_path):
    readme = files("pipeworks.llm").joinpath("README.md").read_text("utf-8")
    namespace = {"spark": spark, "data_dir": generated_dir, "output_dir": str(tmp_path)}
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    sequences_df = spark.read.parquet(f"{tmp_path}/sequences")
    assert (
        sequences_df.select("shard").distinct().count() == 8
        and sequences_df.filter("n_tokens < 4096").count() <= 1
    )
