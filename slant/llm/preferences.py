"""Format preference pairs for training: one prompt, two masked completions.

A chosen and a rejected conversation usually begin alike.  Their longest
common beginning is rendered once as the prompt; what follows in either is a
completion whose mask marks the tokens to learn, those of the assistant.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slant.llm.textbytes import text_buffer
from slant.llm.tokens import encoder

#: How a turn is rendered: its role, its text and its end.
HEAD, TAIL = "<|{}|>\n", "\n"


def _turns(rows: DataFrame, side: str) -> DataFrame:
    """Each pair's turns on one side, in order, as one array."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (
        rows.where(F.col("side") == side)
        .groupBy("pair_id")
        .agg(F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"], t["text"])).alias(side))
    )


def _common(a: Column, b: Column) -> Column:
    """How many turns two conversations begin with alike.  The last turn of the
    shorter one is left to the completions, so neither is empty."""
    most = F.least(F.size(a), F.size(b)) - 1
    differ = F.filter(F.sequence(F.lit(0), most), lambda i: (F.get(a, i) != F.get(b, i)) | (i >= most))
    return F.array_min(differ)


def preference_pairs(turns: DataFrame) -> DataFrame:
    """(pair_id, prompt, chosen, rejected), each an array of turns (role, text).

    ``turns`` has pair_id, side (``chosen`` or ``rejected``), turn, role and
    text.  Null roles and texts count as empty; turns of one number are
    ordered by role and text.  Pairs that lack a side are left out, as are
    null pair_ids.
    """
    turns = turns.where("pair_id is not null")
    both = _turns(turns, "chosen").join(_turns(turns, "rejected"), "pair_id")
    both = both.withColumn("_n", _common(F.col("chosen"), F.col("rejected")))
    rest = lambda side: F.slice(side, F.col("_n") + 1, F.size(side)).alias(side)
    return both.select("pair_id", F.slice("chosen", 1, F.col("_n")).alias("prompt"), rest("chosen"), rest("rejected"))


def token_pairs(pairs: DataFrame, tokenizer: str, learn: str = "assistant") -> DataFrame:
    """Token ids of the ``preference_pairs``: prompt_ids, and for each side its
    ids and a mask that is 1 on the texts and ends of turns by ``learn``."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            columns = [batch.column("pair_id")]
            for side in ("prompt", "chosen", "rejected"):
                turns = batch.column(side)
                role, text = (turns.flatten().field(i).to_pylist() for i in (0, 1))
                parts = [x for r, t in zip(role, text) for x in (HEAD.format(r), t + TAIL)]
                ids, begin = encode(*text_buffer(pa.array(parts, pa.string())))
                learned = np.repeat([x for r in role for x in (0, int(r == learn))], np.diff(begin))
                first = turns.offsets.to_numpy() - turns.offsets[0].as_py()
                at = pa.array(begin[2 * first].astype(np.int32))
                columns.append(pa.ListArray.from_arrays(at, pa.array(ids.astype(np.int32))))
                if side != "prompt":
                    columns.append(pa.ListArray.from_arrays(at, pa.array(learned.astype(np.int8))))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["pair_id", "prompt_ids", "chosen_ids", "chosen_mask", "rejected_ids", "rejected_mask"]
    kinds = ["array<int>", "array<int>", "array<tinyint>", "array<int>", "array<tinyint>"]
    schema = ", ".join([f"pair_id {pairs.schema['pair_id'].dataType.simpleString()}", *map(" ".join, zip(names[1:], kinds))])
    return pairs.mapInArrow(each, schema)
