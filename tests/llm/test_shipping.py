"""Task functions must run on workers where this package is not installed."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
sys.path.insert(0, {root!r})
from geoledger.llm import clustering, jobs, packing, prefix_trie, simhash, toxicity
from geoledger.session import local_session
spark = local_session(2)

def importable(batches):
    for batch in batches:
        try:
            import geoledger
            yield batch
        except ImportError:
            pass

docs = spark.createDataFrame([(i, f"some made-up idiot text {{i % 7}}" if i % 2 else "a made-up clean one") for i in range(60)], "doc_id long, text string")
assert docs.mapInArrow(importable, docs.schema).count() == 0, "the workers can import the package"
labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) AS toxic")
assert packing.packed_documents(docs, jobs.tokenizer_file("word_bpe_49k.json")).count() == 60
assert toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, labels)).count() == 60
assert simhash.simhash_components(docs).count() == 60
vectors = docs.selectExpr("doc_id AS vec_id", "array_repeat(cast(doc_id % 5 as float), 64) AS embedding")
assert clustering.cluster_vectors(vectors).count() == 60
talks = docs.selectExpr("doc_id AS conv_id", "0L AS turn", "'user' AS role", "text")
assert prefix_trie.prefix_trie(talks).filter("depth = 0").count() == 1
"""


def test_workers_need_no_installation(tmp_path):
    root = Path(__file__).resolve().parents[2]
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH" and not k.startswith("SPARK_")}
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p and not Path(p).resolve().is_relative_to(root)]
    environment["PYTHONPATH"] = os.pathsep.join(paths)
    done = subprocess.run([sys.executable, "-c", SCRIPT.format(root=str(root))], cwd=tmp_path, env=environment, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
