"""Chats as one packed stream in which shared beginnings stand once.

Conversations that begin with the same turns share them in a prefix tree.  The
tree is written depth first: a segment is a run of turns that the same
conversations go through, with its place in the stream, the position ids its
characters start at, and the intervals of its ancestors, which are all that it
may attend to besides itself.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm.tables import staged

# A turn is written as <s>[INST]role[/INST]text</s>.
_CONTROL = re.compile(r"\\|<(?=/?s>)|\[(?=/?INST\])")
_TURN = re.compile(r"<s>\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without control strings: a backslash stands inside each, and before each backslash."""
    return _CONTROL.sub(lambda found: "\\\\" if found[0] == "\\" else found[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def format_turn(role: str | None, text: str | None) -> str:
    return f"<s>[INST]{escape(role or '')}[/INST]{escape(text or '')}</s>"


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def loss_spans(formatted: str) -> list[tuple[int, int]]:
    """Where the texts of the assistant stand: only these are learned."""
    return [turn.span(2) for turn in _TURN.finditer(formatted) if turn[1] == "assistant"]


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of one conversation at a time, from batches sorted by conv_id."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        ids = batch["conv_id"].to_numpy()
        cuts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1)]
        for start, stop in zip(cuts, cuts[1:]):
            yield batch.iloc[start:stop]
        rest = batch.iloc[cuts[-1] :]
    if rest is not None and len(rest):
        yield rest


def write_chats(turns: DataFrame, path: str) -> None:
    """Write ``turns`` (conv_id, turn, role, text) to the folders ``segments`` and ``ends`` in ``path``.

    Turns are taken in the order of ``turn``, null first, and then of role and
    text.  Null roles and texts count as empty; rows need a conv_id.
    ``ends`` tells in which segment each conversation ends.
    """
    spark = turns.sparkSession

    def paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chat in _conversations(batches):
            formatted = [format_turn(role, text) for role, text in zip(chat["role"], chat["text"])]
            names, so_far = [], hashlib.blake2b(digest_size=16)
            for turn in formatted:
                so_far.update(turn.encode("utf-8", "replace"))
                names.append(so_far.digest())
            yield pd.DataFrame({"conv_id": chat["conv_id"].to_numpy(), "at": range(len(names)), "path": names, "formatted": formatted})

    order = ["conv_id", "turn", "role", "text"]
    ordered = turns.select(*order).repartition("conv_id").sortWithinPartitions(*order)
    steps = staged(ordered.mapInPandas(paths, "conv_id long, at int, path binary, formatted string"), "chat-paths")
    shared = steps.groupBy("path").agg(F.count("*").alias("chats"), F.min("conv_id").alias("owner"))

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Runs of turns that equally many conversations share; their text only from the first of these."""
        for chat in _conversations(batches):
            chats = chat["chats"].to_numpy()
            cuts = [0, *(np.flatnonzero(chats[1:] != chats[:-1]) + 1), len(chats)]
            names, rows, position = [], [], 0
            for start, stop in zip(cuts, cuts[1:]):
                text = "".join(chat["formatted"].iloc[start:stop])
                own = chat["owner"].iloc[start] == chat["conv_id"].iloc[0]
                names.append(chat["path"].iloc[start])
                rows.append((chat["conv_id"].iloc[0], list(names), stop == len(chats), own, text if own else None, position, len(text)))
                position += len(text)
            yield pd.DataFrame(rows, columns=["conv_id", "branch", "last", "own", "text", "position", "length"])

    counted = steps.join(shared, "path").repartition("conv_id").sortWithinPartitions("conv_id", "at")
    schema = "conv_id long, branch array<binary>, last boolean, own boolean, text string, position long, length long"
    found = staged(counted.mapInPandas(segments, schema), "chat-segments")
    found.where("last").select("conv_id", F.element_at("branch", -1).alias("segment")).write.parquet(f"{path}/ends")

    # A branch sorts right before all that grow from it: depth first.
    in_order = found.where("own").repartitionByRange("branch").sortWithinPartitions("branch")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start = 0
        for batch in batches:
            ends = start + batch["length"].cumsum()
            yield batch.assign(start=ends - batch["length"])
            start = int(ends.iloc[-1]) if len(ends) else start

    fields = "branch array<binary>, text string, position long, length long, part int"
    placed = staged(in_order.select("branch", "text", "position", "length", F.spark_partition_id().alias("part")).mapInPandas(place, fields + ", start long"), "chat-places")
    sizes, before = {}, 0
    for part, size in sorted(placed.groupBy("part").sum("length").collect()):  # one number for each partition
        sizes[part], before = before, before + size
    parts = spark.createDataFrame(list(sizes.items()) or [(0, 0)], "part int, part_start long")
    placed = placed.join(parts, "part").withColumn("start", F.col("start") + F.col("part_start"))
    placed = placed.select(F.element_at("branch", -1).alias("segment"), "branch", "text", "start", "position", "length")

    above = placed.select("segment", F.explode(F.slice("branch", 1, F.size("branch") - 1)).alias("above"))
    spans = placed.select(F.col("segment").alias("above"), F.struct("start", (F.col("start") + F.col("length")).alias("stop")).alias("span"))
    attends = above.join(spans, "above").groupBy("segment").agg(F.sort_array(F.collect_list("span")).alias("attends"))
    spans_of_loss = F.udf(loss_spans, "array<struct<start:int,stop:int>>", useArrow=True)
    full = placed.join(attends, "segment", "left").withColumn("attends", F.coalesce("attends", F.array().cast("array<struct<start:bigint,stop:bigint>>")))
    full.drop("branch").withColumn("loss", spans_of_loss("text")).repartitionByRange("start").sortWithinPartitions("start").write.parquet(f"{path}/segments")


def read_chats(spark: SparkSession, path: str) -> DataFrame:
    """Each conversation put together again: ``conv_id``, ``formatted`` and its ``loss`` spans.

    A conversation is what its last segment attends to, and that segment.
    """
    segments, ends = spark.read.parquet(f"{path}/segments"), spark.read.parquet(f"{path}/ends")
    last = ends.join(segments.select("segment", "start", "attends"), "segment")
    parts = last.select("conv_id", F.explode(F.concat(F.col("attends.start"), F.array("start"))).alias("start"))
    pieces = parts.join(segments.select("start", "position", "text", "loss"), "start")
    moved = F.transform("loss", lambda span: F.struct((span["start"] + F.col("position")).alias("start"), (span["stop"] + F.col("position")).alias("stop")))
    chats = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("position", "text", moved.alias("loss")))).alias("parts"))
    return chats.select("conv_id", F.array_join("parts.text", "").alias("formatted"), F.flatten("parts.loss").alias("loss"))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Sizes and digests of conversations (conv_id, formatted, loss) as they were read back."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, formatted, loss in zip(batch["conv_id"], batch["formatted"], batch["loss"]):
                turns = parse_turns(formatted)
                learned = "".join(unescape(formatted[span["start"] : span["stop"]]) for span in loss)
                whole = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((conv_id, len(turns), _sha256(whole), len(learned), _sha256(learned), len(formatted)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return chats.mapInPandas(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()
