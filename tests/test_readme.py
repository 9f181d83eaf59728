import re
from pathlib import Path

REPO_ROOT = Path(__file__).parent.parent


def test_readme_library_example_runs(spark, awkward_dir, tmp_path):
    readme = (REPO_ROOT / "README.md").read_text("utf-8")
    namespace = {"spark": spark, "data_dir": awkward_dir, "output_dir": str(tmp_path)}
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    assert namespace["persons"].read().count() > namespace["before_the_merge"].count()
    assert namespace["balances"].filter("op_id = 1").first().balance == -1
