"""Format logged turns as chat training text after a minimum-cost repair of their role sequence.

Dynamic programming over an automaton of valid role transitions chooses between merging a turn into
the previous one, relabelling it and inserting empty turns; see ``kernels.roles``.

Long conversations are split into parts so that no task holds all of their text. Each part is
summarized as a state-to-state cost matrix. Chaining these small matrices gives the boundary states
on the minimum-cost path through the conversation, so each part can be rendered independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from almoner.functions.columns import alias_columns
from almoner.llm.kernels import conversations as kernels
from almoner.llm.kernels.roles import RoleAutomaton, ChatTemplate
from almoner.relational.joins import lookup_join
from almoner.relational.ranking import assign_surrogate_ids
from almoner.sources.scratch import materialize, materialize_with_metrics

_TURN_SORT_COLUMNS = ["lacks_number", "turn", "role", "text"]
_PART_KEY = ["conversation", "part"]
_RESULT_SCHEMA = """
    conv_id bigint, part bigint, text string, roles array<string>,
    trained_spans array<struct<start: bigint, end: bigint>>,
    cost double, n_merged bigint, n_relabelled bigint, n_inserted bigint
"""


def format_chats(
    turns_df: DataFrame,
    automaton: RoleAutomaton = RoleAutomaton(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1000,
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` as one row per conversation or part of a long one.

    Concatenating ``text`` in ``part`` order gives the full conversation. ``roles`` lists the roles
    of the turns that start in the part, ``trained_spans`` holds the code point ranges of the
    assistant's messages, and ``cost`` and the three counts summarize the repairs.

    Turns are sorted by turn number (nulls last), then by role and text. Duplicate rows count as
    separate turns. Null text is treated as empty, and null or unknown roles are always relabelled.
    Rows with a null ``conv_id`` form one conversation. A turn's text is never split or truncated.
    Ties between equal-cost repairs are broken deterministically. Other columns are ignored, and
    empty input returns no rows.
    """
    conversation_key = struct(col("conv_id").cast("bigint").alias("conv_id"))
    key_columns = alias_columns(
        conversation=conversation_key, lacks_number=isnull("turn")
    )
    keyed_df = turns_df.select(*key_columns, "turn", "role", "text")
    turn_counts_df = keyed_df.groupBy("conversation").count()
    long_keys_df, metrics = materialize_with_metrics(
        turn_counts_df.where(col("count") > part_turns).drop("count"),
        "long-chats",
        count=count("*"),
    )
    short_chats_df = lookup_join(keyed_df, long_keys_df, "conversation", "left_anti")
    parts_df = _collect_turns(short_chats_df.withColumn("part", lit(0).cast("bigint")))
    parts_df = parts_df.withColumns(
        dict.fromkeys(["entry", "exit"], lit(None).cast("string"))
    )
    if metrics["count"]:
        long_chats_df = lookup_join(keyed_df, long_keys_df, "conversation", "left_semi")
        parts_df = parts_df.unionByName(
            _split_into_parts(long_chats_df, automaton, part_turns)
        )

    schema = StructType.fromDDL(_RESULT_SCHEMA)
    return parts_df.mapInArrow(
        kernels.make_renderer(automaton, template, to_arrow_schema(schema)), schema
    )


def _collect_turns(df: DataFrame) -> DataFrame:
    return df.groupBy(_PART_KEY).agg(
        sort_array(collect_list(struct(_TURN_SORT_COLUMNS))).alias("turns")
    )


def _split_into_parts(
    df: DataFrame, automaton: RoleAutomaton, part_turns: int
) -> DataFrame:
    """Split conversations into parts and add the entry and exit state of each part."""
    numbered_df = assign_surrogate_ids(
        df, ["conversation", *_TURN_SORT_COLUMNS], after=0, into="number"
    )
    offsets_df = numbered_df.groupBy("conversation").agg(F.min("number").alias("first"))
    joined_df = lookup_join(numbered_df, offsets_df, "conversation")
    part_index = expr(f"(number - first) div {part_turns}")
    parts_df = materialize(
        _collect_turns(joined_df.withColumn("part", part_index)), "chat-parts"
    )

    key_schema = "conversation struct<conv_id: bigint>, part bigint"
    boundary_states_df = (
        parts_df.select(*_PART_KEY, col("turns.role").alias("roles"))
        .mapInArrow(
            kernels.make_cost_table_builder(automaton),
            f"{key_schema}, costs array<double>",
        )
        .repartition("conversation")
        .sortWithinPartitions(_PART_KEY)
        .mapInArrow(
            kernels.make_boundary_state_resolver(automaton),
            f"{key_schema}, entry string, exit string",
        )
    )
    return parts_df.join(boundary_states_df, _PART_KEY)
