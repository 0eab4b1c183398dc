"""Tests that the documentation stays in sync with the CLI."""

import re
import shlex
from pathlib import Path

from feedlens import cli

ROOT = Path(__file__).parents[1]
README = (ROOT / "README.md").read_text(encoding="utf-8")
QUERY_LIST = (ROOT / "docs" / "queries.md").read_text(encoding="utf-8")


def test_readme_lists_every_command():
    commands = [job.__name__.replace("_", "-") for job in cli.JOBS]
    assert [command for command in commands if f"`{command}`" not in README] == []


def test_example_commands_are_valid():
    unwrapped_docs = (README + QUERY_LIST).replace("\\\n", "")
    examples = re.findall("^python -m feedlens (.+)$", unwrapped_docs, re.MULTILINE)
    assert examples
    for example in examples:
        job, _options = cli.parse_command(shlex.split(example))
        assert job in cli.JOBS
