"""Test that the example in the subpackage's README runs as written."""

import re
from pathlib import Path

from logloom import llm
from logloom.llm.warc import write_archives
from logloom.sources.tables import create_literal_df
from tests.llm.corpora import generate_text, get_tokenizer_path
from tests.support import assert_same_rows


def test_readme_example_converts_archives_to_token_files(spark, tmp_path):
    texts = [
        generate_text(0, 200),
        generate_text(0, 200).replace(" ", "  "),
        generate_text(2, 200),
        generate_text(3, 200),
    ]
    rows = [
        (n, "http://a.example", f"<nav>Home</nav><p>{text}")
        for n, text in enumerate(texts)
    ]
    pages = create_literal_df(spark, rows, "page_id bigint, url string, html string")
    write_archives(pages, str(tmp_path / "crawl"))
    namespace = {
        "spark": spark,
        "benchmark": create_literal_df(
            spark, [(0, generate_text(2, 20))], "item_id bigint, text string"
        ),
        "tokenizer_json": get_tokenizer_path("byte_bpe_50k"),
    }
    readme = Path(llm.__file__).with_name("README.md").read_text()
    [script] = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(script.replace('"out/', f'"{tmp_path}/'), namespace)
    assert_same_rows(namespace["docs"], [(0, texts[0]), (3, texts[3])])
    assert_same_rows(namespace["families"].select("component_id"), zip([0, 0, 2, 3]))
    assert namespace["scores"].count() == 2
    assert (
        namespace["tenth_token"]
        == namespace["sequences"].orderBy("sequence_id").first().input_ids[9]
    )
