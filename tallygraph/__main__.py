"""Command line: ``python -m tallygraph <job> <arguments>`` (or through spark-submit).

Jobs:
  word-count INPUT OUTPUT
  pair-count INPUT OUTPUT
  vocabulary-count PATTERNS CORPUS OUTPUT
  join-pagerank BASE INPUT ITERATIONS
  full-graph-pagerank INPUT OUTPUT ITERATIONS
  export-graph BASE INPUT
  saved-graph-pagerank BASE ITERATIONS
  export-and-rank BASE INPUT ITERATIONS
  directory-ranking BASE ITERATIONS [DIRECTORY]
  saved-vocabulary-count VOCABULARY CORPUS OUTPUT
  search-index TABLES OUTPUT
  look-up INDEX WORD
"""

from __future__ import annotations

import argparse
import sys

from tallygraph.plans import jobs
from tallygraph.session import build_session

JOBS = {
    "word-count": (jobs.word_count_job, ["input", "output"]),
    "pair-count": (jobs.pair_count_job, ["input", "output"]),
    "vocabulary-count": (jobs.vocabulary_count_job, ["patterns", "corpus", "output"]),
    "join-pagerank": (jobs.join_pagerank_job, ["base", "input", "iterations:int"]),
    "full-graph-pagerank": (jobs.full_graph_pagerank_job, ["input", "output", "iterations:int"]),
    "export-graph": (jobs.export_graph_job, ["base", "input"]),
    "saved-graph-pagerank": (jobs.saved_graph_pagerank_job, ["base", "iterations:int"]),
    "export-and-rank": (jobs.export_and_rank_job, ["base", "input", "iterations:int"]),
    "directory-ranking": (jobs.directory_ranking_job, ["base", "iterations:int", "directory:optional"]),
    "saved-vocabulary-count": (jobs.saved_vocabulary_count_job, ["vocabulary", "corpus", "output"]),
    "search-index": (jobs.search_index_job, ["tables", "output"]),
    "look-up": (jobs.look_up_job, ["index", "word"]),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallygraph", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = parser.add_subparsers(dest="job", required=True)
    for name, (_, params) in JOBS.items():
        p = sub.add_parser(name)
        for param in params:
            pname, _, ptype = param.partition(":")
            p.add_argument(pname, type=int if ptype == "int" else str, nargs="?" if ptype == "optional" else None)
    args = parser.parse_args(argv)
    func, params = JOBS[args.job]
    values = [getattr(args, p.partition(":")[0]) for p in params]
    spark = build_session(f"tallygraph-{args.job}", args.master)
    try:
        func(spark, *values)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
