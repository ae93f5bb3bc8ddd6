import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from segwatch.llm import packing, token_files
from segwatch.llm.shared import BATCH_SETTING, small_batches, stored
from segwatch.llm.textbytes import batches_of
from segwatch.llm.token_ids import ChunkEncoder, in_a_row, library_encoder, tokenizer_file
from tests.llm.conftest import ODD

TEXTS = [*(x for x in ODD if x is None or isinstance(x, str)), "0 0 a 0 b0 0b", " zero 0", "ａ０ ０ ² x² é ́e don't l'été", "under_score x.y(z) tail  ", " ".join(f"w{chr(97 + k % 26)}{'é' * (k % 7)}" for k in range(3000))]


def encoded(encoder, texts):
    found = []
    for _, data, bounds in batches_of([pa.record_batch([pa.array(texts, pa.string())], ["text"])], size=1 << 12):
        ids, cuts = encoder(data, bounds)
        found += [ids[a:b].tolist() for a, b in zip(cuts[:-1], cuts[1:])]
    return found


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
@pytest.mark.parametrize("vocabulary", [packing.VOCABULARY, token_files.VOCABULARY])
def test_ids_of_words_encoded_together_are_those_of_whole_texts(vocabulary):
    tokenizer = Tokenizer.from_file(tokenizer_file(vocabulary))
    tokenizer.encode_special_tokens = True
    expected = [tokenizer.encode(x or "", add_special_tokens=False).ids for x in TEXTS]
    assert encoded(library_encoder(tokenizer_file(vocabulary)), TEXTS) == expected


def test_chunks_that_come_back_are_encoded_once():
    seen = []

    def encode(texts):
        seen.extend(texts)
        return in_a_row([list(x.encode()) for x in texts])

    encoder = ChunkEncoder(encode, remembered=40)
    for k in range(30):
        text = f" often again n{k} m{k} o{k}"
        data = np.frombuffer(text.encode(), np.uint8)
        ids, _ = encoder(data, np.array([0, len(data)]))
        assert ids.tolist() == data.tolist()
    assert seen.count(" often") == seen.count(" again") == 1
    assert len(encoder.keys) <= 40


def test_python_gets_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], ["size"])

    before = spark.conf.get(BATCH_SETTING)
    texts = spark.range(0, 2000, numPartitions=1).selectExpr("repeat('text ', 2000) AS text")
    with small_batches(spark, "1m"):
        found = [row.size for row in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 19e6 and max(found) < 2e6
    assert spark.conf.get(BATCH_SETTING) == before


def test_stored_rows_take_little_room(spark):
    files = stored(spark.range(1000), "numbers").inputFiles()
    assert files and all(".zstd." in name for name in files)
