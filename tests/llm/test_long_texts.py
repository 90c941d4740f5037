"""Test peak worker memory for a single very long text, which is never truncated."""

import json
import re
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from stakegraph.llm import byte_bpe, jaccard, rule_statistics, simhash
from stakegraph.llm.fill_in_middle import FillInMiddle
from stakegraph.llm.resampling import ImportanceModel
from stakegraph.llm.texts import Texts
from tests.llm import samples

WORKER_MEMORY_LIMIT_MB = 400
CHAPTER_WORDS, CHAPTERS = 120_000, 25
TOTAL_WORDS = CHAPTER_WORDS * CHAPTERS


def round_trip(texts):
    codec = byte_bpe._Codec(samples.load_bpe_ranks())
    return codec.decode(*codec.encode(texts)) == texts.to_arrow()


# Each case pairs a function that runs an operator's kernel on about 20 MB of prose with its expected result.
CASES = {
    "encoding": (round_trip, True),
    "encoding one piece": (
        lambda _: round_trip(Texts.of(pa.array(["a" * 4_000_000]))),
        True,
    ),
    "quality": (
        lambda texts: rule_statistics._count(texts)["n_repeat_words"].tolist(),
        [TOTAL_WORDS],
    ),
    "simhash": (
        lambda texts: len(simhash._compute_fingerprints(texts, 3)["fingerprint"]),
        1,
    ),
    "jaccard": (
        lambda texts: 0.9 < len(jaccard.shingle_sets(texts, 5)[0]) / CHAPTER_WORDS <= 1,
        True,
    ),
    "resampling": (
        lambda texts: ImportanceModel(np.ones(9, int))
        ._weights(texts)["n_words"]
        .tolist(),
        [TOTAL_WORDS],
    ),
    "infilling": (
        lambda texts: FillInMiddle()._transform(texts, pa.array([b"\1" * 32]))["form"],
        ["spm"],
    ),
}


def get_peak_memory_mb():
    """Return the peak RSS in MB from ``VmHWM``, which unlike ``getrusage`` is not inherited from the parent process."""
    return (
        int(re.search(r"VmHWM:\s*(\d+)", Path("/proc/self/status").read_text())[1])
        // 1024
    )


def measure_case_memory(name):
    """Run a case and return its result and the increase in this process's peak memory, in MB."""
    chapter = np.frombuffer(f"{samples.prose(0, CHAPTER_WORDS)}\n".encode(), np.uint8)
    texts = Texts(np.tile(chapter, CHAPTERS), np.array([0, len(chapter) * CHAPTERS]))
    baseline_mb = get_peak_memory_mb()
    return CASES[name][0](texts), get_peak_memory_mb() - baseline_mb


@pytest.fixture(scope="module")
def measured():
    def run_in_subprocess(name):
        command = [sys.executable, "-m", __name__, name]
        return json.loads(
            subprocess.run(
                command, cwd=Path(__file__).parents[2], capture_output=True
            ).stdout
        )

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_in_subprocess, name) for name in CASES}


@pytest.mark.skipif(sys.platform != "linux", reason="peak memory is read from /proc")
@pytest.mark.parametrize("name", CASES)
def test_long_text_stays_within_worker_memory_limit(measured, name):
    result, peak_increase_mb = measured[name].result()
    assert result == CASES[name][1] and peak_increase_mb < WORKER_MEMORY_LIMIT_MB


if __name__ == "__main__":
    print(json.dumps(measure_case_memory(sys.argv[1])))
