"""The library and its tests stand on their own."""

import pathlib
import subprocess
import sys

ROOT = pathlib.Path(__file__).resolve().parents[1]


def test_library_and_tests_import_nothing_from_the_entry_module():
    for folder in ("tradelake", "tests"):
        for path in (ROOT / folder).rglob("*.py"):
            if path.resolve() == pathlib.Path(__file__).resolve():
                continue
            text = path.read_text()
            assert "import _checks" not in text and "from _checks" not in text, path
            assert "import __spark_entry__" not in text, path


def test_library_imports_in_a_clean_interpreter():
    code = (
        "import tradelake.plans.batch, tradelake.streaming.jobs, tradelake.oracles, tradelake.plans.etl_job; "
        "import sys; assert '_checks' not in sys.modules and '__spark_entry__' not in sys.modules"
    )
    subprocess.run([sys.executable, "-c", code], cwd=ROOT, check=True)
