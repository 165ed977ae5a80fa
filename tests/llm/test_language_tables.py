"""Letters of language labelling, and task functions that work where this package is not installed."""

from __future__ import annotations

import subprocess
import sys

from pyspark import cloudpickle

import tagstream.llm
from tagstream.llm import language_crf


def test_numbers_that_look_like_letters_are_no_words():
    assert len(language_crf.read_words("½ ² Ⅷ 3 _").starts) == 0
    assert len(language_crf.read_words("a½b ñ 漢").starts) == 4


def test_reading_words_needs_no_installed_package(tmp_path):
    cloudpickle.register_pickle_by_value(tagstream.llm)
    (tmp_path / "function").write_bytes(cloudpickle.dumps(language_crf.read_words))
    code = ("import sys, pickle; read = pickle.load(open('function', 'rb')); "
            "assert not any(m.startswith('tagstream') for m in sys.modules); print(len(read('two words').starts))")
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env={"PATH": "/usr/bin"}, capture_output=True, text=True, timeout=60)
    assert done.stdout.strip() == "2", done.stderr


def test_fitting_texts_with_such_numbers():
    """Made-up lines of two languages; the words that are fitted are those that are read."""
    texts = [("the ½ of a²b and ⅷ more words here", "x"), ("ñandú más ½ que años", "y")] * 5
    assert language_crf.fit(texts, epochs=2) is not None
