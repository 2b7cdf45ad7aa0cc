"""The command line runs a job in its own Spark application."""

from __future__ import annotations

import glob
import os
import subprocess
import sys
import tempfile

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(*arguments):
    env = dict(os.environ, PYTHONPATH=ROOT + os.pathsep + os.environ.get("PYTHONPATH", ""))
    cmd = [sys.executable, "-m", "tallygraph", "--master", "local[2]", *arguments]
    done = subprocess.run(cmd, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    return done.stdout


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def parts(folder):
    lines = []
    for part in sorted(glob.glob(f"{folder}/part-*")):
        with open(part, encoding="utf-8") as f:
            lines += f.read().splitlines()
    return lines


def test_counts_from_the_command_line():
    work = tempfile.mkdtemp(prefix="cli-test-")
    write(f"{work}/corpus.txt", "b a\na 'b'\n")
    run("word-count", f"{work}/corpus.txt", f"{work}/out")
    assert parts(f"{work}/out") == ["a\t2", "b\t2"]
    write(f"{work}/saved.txt", "b\t1\nc\t1\n")
    run("saved-vocabulary-count", f"{work}/saved.txt", f"{work}/corpus.txt", f"{work}/saved")
    assert parts(f"{work}/saved") == ["b\t2"]


def test_rankings_from_the_command_line():
    """A made-up graph of two pages; the directory lies in its usual place below the base path."""
    base = tempfile.mkdtemp(prefix="cli-test-") + "/"
    write(f"{base}Edges/part-0", "97\t98\nbad\n")
    write(f"{base}Vertices/part-0", "a\nb\n")
    run("saved-graph-pagerank", base, "2")
    assert [line.split(",")[0] for line in parts(f"{base}output2")] == ["(b", "(a"]
    assert [line.split("\t")[1:] for line in parts(f"{base}quarantine/Edges")] == [["2", "bad"]]
    other = tempfile.mkdtemp(prefix="cli-test-") + "/"
    write(f"{other}Edges/part-0", "97\t98\n")
    write(f"{other}input/world-universities.csv", "X,B,http://b.example\n")
    run("directory-ranking", other, "2")
    assert [line.split("\t")[0] for line in parts(f"{other}output2")] == ["B"]
