"""Tests that the README examples run as written."""

import re
import shutil
from pathlib import Path

from logloom.cli import main

REPO_ROOT = Path(__file__).parent.parent


def test_readme_examples_run(spark, tmp_path):
    def rewrite_paths(text: str) -> str:
        return re.sub(r"\b(out|examples)/", rf"{tmp_path}/\1/", text)

    settings_path = (
        shutil.copytree(REPO_ROOT / "examples", tmp_path / "examples") / "settings.xml"
    )
    settings_path.write_text(rewrite_paths(settings_path.read_text()))
    readme = rewrite_paths((REPO_ROOT / "README.md").read_text())
    commands, *scripts = re.findall(r"```(?:sh|python)\n(.*?)```", readme, re.DOTALL)[
        :4
    ]

    for command in commands.splitlines():
        assert main(command.removeprefix("python -m logloom ").split()) == 0
    assert len((tmp_path / "out/log/shop.log").read_text().splitlines()) == 1000

    spark.sql("SELECT 'A a' AS line").write.parquet(str(tmp_path / "out/inbox"))
    namespace = {"session_in_use": spark}
    exec("".join(scripts).replace("build_session()", "session_in_use"), namespace)
    assert namespace["log"].first().log_key == "[2024-01-01 00:00:00]"
    assert re.fullmatch("[A-Z]{2}-[0-9]{4}", namespace["people"].first().plate)
    assert namespace["counts"].read().collect() == [("a", 2)]
    assert (
        namespace["refunds"].count(),
        str(namespace["spring"].first().max_decimal),
    ) == (20, "124.88")
