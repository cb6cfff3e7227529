import os
import random
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from starmart.llm.jobs import PIECE_MODEL_FILE, get_piece_model
from starmart.llm.piece_model import UNKNOWN, Piece, PieceModel
from starmart.llm.pieces import PieceTokenizer, decode, encode
from tests.llm.support import ODD_DOCUMENTS, sorted_rows, create_df


@pytest.fixture(scope="module")
def model(spark):
    return get_piece_model(spark)


def test_token_ids_match_sentencepiece(model, medium_dir):
    reference_tokenizer = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )
    rng = random.Random(11)
    texts = pq.read_table(f"{medium_dir}/documents.parquet")["text"].to_pylist()
    texts += [
        "".join(piece.text for piece in rng.sample(model.pieces[:size], 5))
        for size in [3000, 32000] * 3000
    ]
    texts += [char * count for char in " a-.\n" for count in range(40)] + [
        "😀\x00 ▁x",
        "ab" * 2000,
    ]
    assert PieceTokenizer(model).encode(
        pa.array(texts)
    ).to_pylist() == reference_tokenizer.encode(texts)


def test_unigram_segmentation_maximizes_score():
    @cache
    def compute_best_score(text):
        prefixes = [piece for piece in scores if text.startswith(piece)]
        return max(
            (
                scores[piece] + compute_best_score(text[len(piece) :])
                for piece in prefixes
            ),
            default=0,
        )

    rng = random.Random(12)
    vocabulary = [
        *"abc",
        *("".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(40)),
    ]
    scores = {text: -rng.randint(1, 9) for text in vocabulary}
    model = PieceModel(
        (Piece("<unk>", kind=UNKNOWN), *map(Piece, scores, scores.values())),
        add_leading_space=False,
    )
    texts = ["".join(rng.choices("abc", k=rng.randrange(30))) for _ in range(500)]
    tokenizer = PieceTokenizer(model)

    encoded = tokenizer.encode(pa.array(texts))

    assert tokenizer.decode(encoded).to_pylist() == texts
    assert [
        sum(model.pieces[token_id].score for token_id in ids)
        for ids in encoded.to_pylist()
    ] == list(map(compute_best_score, texts))
    assert tokenizer.encode(pa.array(["aéb"])).to_pylist() == [[1, 0, 2]]


def test_encode_decode_round_trips_edge_cases(spark, model):
    docs = [
        *ODD_DOCUMENTS,
        (1, " two  spaces, 梦 and 😀\r\n"),
        (2, "many words " * 200_000),
        (3, "e" * 10_000),
    ]
    encoded_df = encode(
        create_df(spark, docs).withColumn("n_tokens", lit("old")), model, verify=True
    ).drop("text")

    rows = decode(encoded_df, model).collect()

    assert sorted_rows((row.doc_id, row.text) for row in rows) == sorted_rows(docs)
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids or []) for row in rows
    )
    assert encode(create_df(spark, []), model).collect() == []


def test_decode_handles_special_and_invalid_token_ids(spark, model):
    tokens_df = create_df(
        spark, [([1, 264, 2, None, 99_999, 258],)], "token_ids array<bigint>"
    )
    assert decode(tokens_df, model).first().text == "a ⁇  ⁇ �"
