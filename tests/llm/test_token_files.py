"""Token files written and read back, held against the tokenizer itself."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessellate.llm.token_files import document_checksums, read_token_files, write_token_files

END = 2


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    return os.path.join(folder, "word_bpe_49k.json")


def test_files_give_back_every_id_in_order(spark, tmp_path, vocabulary):
    # Made-up texts: null, empty, white space, odd characters, a repeated id and one very long text.
    texts = {
        9: "The last one.", 1: None, 2: "", 3: " \n\t ", 4: "naïve 你好 \U0001f600 \x00 é", 5: "over and over again " * 20_000,
        7: "</s> <s> [INST]", 8: "a" * 5_000,
    }
    rows = [*texts.items(), (6, "second"), (6, "first")]
    path = str(tmp_path / "ids")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), path, vocabulary, END)

    tokenizer = Tokenizer.from_file(vocabulary)
    ordered = sorted((doc, text or "") for doc, text in rows)
    want = [(doc, tokenizer.encode(text, add_special_tokens=False).ids + [END]) for doc, text in ordered]
    read = sorted(read_token_files(spark, path).collect(), key=lambda r: (r.shard, r.segment, r["first"]))
    assert [(r.doc_id, list(r.ids)) for r in read] == want

    sums = sorted(document_checksums(spark, path).collect(), key=lambda r: r.start)
    starts = np.cumsum([0] + [len(ids) for _, ids in want])
    assert [(r.doc_id, r.start, r.n_ids, r.ids_crc32) for r in sums] == [
        (doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for (doc, ids), start in zip(want, starts.tolist())
    ]


def test_no_documents_give_no_ids(spark, tmp_path, vocabulary):
    path = str(tmp_path / "ids")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, vocabulary, END)
    assert read_token_files(spark, path).isEmpty() and document_checksums(spark, path).isEmpty()
