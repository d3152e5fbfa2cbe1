"""All credentials in this file are fake test data."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import documents
from tests.support import rows
from tiffinhouse.llm.automata import compile_patterns

FRAGMENTS = [
    *[
        "password",
        "PassWd",
        "secret",
        "TOKEN",
        "api_key",
        "apikey",
        "api__key",
        "AKIA",
        "akia",
    ],
    *[
        "=",
        "=",
        ":",
        " ",
        "  ",
        '"',
        "'",
        ",",
        "\n",
        ".",
        "-",
        "é",
        "\U0001f511",
        "ſecret",
    ],
    *[
        "0123abcd",
        "deadbeef",
        "f",
        "9",
        "ABCD1234",
        "Z",
        "ghp_",
        "xoxb-",
        "eyJ",
        ": Bearer ",
    ],
]


def test_compiled_dfa_is_minimal():
    assert len(compile_patterns(["(a|b)*abb"], search=False).accepts) == 4 + 1
    assert len(compile_patterns(["ab|cb|db"], search=True).accepts) == 3


@pytest.mark.parametrize(
    "pattern",
    [
        "(a*b?)*c",
        "(ab|a){2,3}c?",
        r"[^a]\d+\W",
        "(?i:A[b-c])+.",
        "a(b*|c+)*a",
        "(a?){3}b",
    ],
)
def test_forward_and_backward_dfas_agree_with_re_fullmatch(pattern):
    rng = random.Random(pattern)
    forward, backward = (
        compile_patterns([pattern], False, reverse) for reverse in (False, True)
    )
    for _ in range(150):
        text = "".join(rng.choices("aabbcC1\n", k=rng.randint(1, 6))).encode()
        prefixes = [text[: end + 1] for end in range(len(text))]
        expected = [bool(re.fullmatch(pattern.encode(), prefix)) for prefix in prefixes]
        assert np.array_equal(forward.accepts[forward.run(text)], expected)
        assert backward.accepts[backward.run(text[::-1])[-1]] == expected[-1]
