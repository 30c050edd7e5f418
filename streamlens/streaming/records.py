"""Config-record streams: the running fold per age, and the table load.

The fold keeps, per age, the folded texts and the record count in value
state and emits the updated fold for every input record, in arrival order
within each micro-batch.  The state survives restarts with the checkpoint.
"""

from __future__ import annotations

import sys
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.operators import records as R
from streamlens.streaming.keyed import KeyState, process_by_key

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOLD_STATE = "k bigint, label string, remark string, value string, voice_value string"
FOLD_OUTPUT = ("kafka_partition int, kafka_offset bigint, age_key int, k bigint, label string, "
               "remark string, value string, voice_value string, age bigint")
TEXTS = ["label", "remark", "value", "voice_value"]


def _text(v) -> str:
    return "null" if v is None else str(v)


def _fold(key: tuple, rows: pd.DataFrame, state: KeyState) -> pd.DataFrame:
    """``acc = acc + next`` on the texts and ``age = acc.age + next.age div 2``."""
    age = int(key[0])
    half = int(age / 2)  # integer division toward zero
    k, *texts = (state.rows() or [(0, None, None, None, None)])[0]
    out = []
    for rec in rows.sort_values(["ingest_time", "kafka_partition", "kafka_offset"], kind="mergesort").itertuples():
        current = [None if pd.isna(v) else v for v in (getattr(rec, c) for c in TEXTS)]
        texts = current if k == 0 else [_text(a) + _text(b) for a, b in zip(texts, current)]
        k += 1
        out.append((int(rec.kafka_partition), int(rec.kafka_offset), age, k, *texts, age + (k - 1) * half))
    state.replace([(k, *texts)])
    return pd.DataFrame(out, columns=[c.split()[0] for c in FOLD_OUTPUT.split(", ")])


def record_fold_stream(records: DataFrame) -> DataFrame:
    """Running folds from a stream of decoded records (rows without an age
    are skipped; they are quarantined by the decoder's caller)."""
    keyed = records.where(F.col("age").isNotNull()).select(
        "kafka_partition", "kafka_offset", "ingest_time", "age", *TEXTS)
    return process_by_key(keyed, ["age"], FOLD_STATE, FOLD_OUTPUT, _fold)


def decoded_record_stream(messages: DataFrame) -> DataFrame:
    """Decoded records (with ingest_time) from raw config-topic rows."""
    decoded = R.decode_records(messages)
    return R.accepted_records(decoded, "ingest_time")
