import random
import zlib

import numpy as np
import pytest

from framesight.llm.jobs import tokenizer_json
from framesight.llm.token_records import (WordEncoder, describe_token_records, read_record_at, read_records,
                                          write_token_records)

from .helpers import ODD_TEXTS, documents, prose


def test_same_ids_as_the_tokenizer_gives_for_whole_texts():
    encoder = WordEncoder(tokenizer_json())
    rng = random.Random(5)
    pieces = ["a", "é", "Zz", "'s", " ", "  ", "\n", "\n\n", "\t", "12", ",", "!!", "***", "<|endoftext|>", "日本", " the", "\x85", "😀", "\r\n"]
    for text in ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(5000)]:
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == whole, repr(text)


def test_round_trip_in_order(spark, tmp_path):
    texts = ODD_TEXTS | {k: prose(k, 30) for k in range(500, 450, -1)}
    manifest = write_token_records(documents(spark, texts, "start"), tokenizer_json(), 2, str(tmp_path))
    encoder = WordEncoder(tokenizer_json())
    ids = {k: encoder.tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for k, t in texts.items()}
    files = manifest.orderBy("part").collect()
    records = [(k, x.tolist()) for f in files for k, x in read_records(f["path"], f["id_bytes"])]
    assert records == sorted(ids.items())
    start = 0
    for r in describe_token_records(manifest).orderBy("doc_id").collect():
        want = ids[r["doc_id"]]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(want), zlib.crc32(np.array(want, "<u4").tobytes()))
        start += len(want)
    last = files[-1]
    assert read_record_at(last["path"], last["id_bytes"], last["n_records"] - 1)[0] == 500


def test_damage_is_noticed(spark, tmp_path):
    path = write_token_records(documents(spark, {1: "some words"}), tokenizer_json(), 2, str(tmp_path)).first()["path"]
    with open(f"{path}.tokens", "r+b") as f:  # corrupted on purpose
        f.seek(22)
        f.write(b"\xff")
    with pytest.raises(ValueError):
        list(read_records(path, 2))


def test_no_documents(spark, tmp_path):
    assert describe_token_records(write_token_records(documents(spark, {}), tokenizer_json(), 2, str(tmp_path))).count() == 0
