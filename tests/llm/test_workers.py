"""Executors need no copy of the library: its functions travel with the tasks."""

import os
import subprocess
import sys

from tests.conftest import data_folder

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
SCRIPT = """
import inspect, sys
sys.path.insert(0, sys.argv[1])
from encore.llm import queries
from encore.session import build_session
spark = build_session("local[4]", shuffle_partitions=4)
spark.sparkContext.setLogLevel("ERROR")

def absent(rows):
    try:
        import encore
    except ModuleNotFoundError:
        yield from rows

assert spark.range(3).mapInArrow(absent, "id long").count() == 3, "workers can import the library"
named = [f for n, f in vars(queries).items() if inspect.isfunction(f) and list(inspect.signature(f).parameters) == ["spark", "folder"]]
for query in named:
    assert query(spark, sys.argv[2]).count() or query is queries.phrase_collocations, query
print("ran", len(named))
"""


def test_every_query_runs_on_workers_without_the_library(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT, ROOT, data_folder("sf0.001")], cwd=tmp_path, env=env,
                          capture_output=True, text=True)
    assert "ran 13" in done.stdout, done.stderr[-3000:]
