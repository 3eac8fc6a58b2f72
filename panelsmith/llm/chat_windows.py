"""Chat transcripts as training windows within a token budget.

What the system turn leaves of the budget is a step.  A transcript is cut where the
running sum of its tokens passes a multiple of the step, and a turn that lies across
such a place gets a window of its own.  Every window starts with the system turn and
as many of the last turns before it as fit; a repeated turn is read again but never
trained on again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tokens in a window, its marks included, and turns repeated from the one before, at most.
BUDGET = 512
HISTORY = 2
#: A word, a number or any other character that isn't blank.
TOKEN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"
#: Tokens of the mark that ends a window.
_END = 4
#: A turn reads <s>role[INST]text[/INST], a window ends with </s>.
_CONTROL = r"/?s>|/?INST\]"


def escaped(text: Column) -> Column:
    """Puts a backslash into every control string, and one more into escaped ones."""
    return F.regexp_replace(text, rf"([<\[])(\\*(?:{_CONTROL}))", r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*(?:{_CONTROL}))", "$1$2")


def _head(role: Column) -> Column:
    return F.concat(F.lit("<s>"), escaped(role), F.lit("[INST]"))


def _written(role: Column, text: Column) -> Column:
    """A turn as it stands in a window."""
    return F.concat(_head(role), escaped(text), F.lit("[/INST]"))


def chat_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """One row per window: conv_id, window, formatted, n_repeated, loss.

    ``turns`` has conv_id, turn, role and text, ordered by turn, then role and text.
    ``formatted`` begins with ``n_repeated`` turns that earlier windows hold.  ``loss``
    lists (start, length), in code points, of the assistant texts to train on; each
    text is in one window's list.  A turn is never cut: only a turn that doesn't fit
    beside the system turn, or a system turn above three quarters of the budget, makes
    a window pass the budget.  NULL roles and texts are empty; repeated rows are turns.
    An empty table gives no windows.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    tokens = F.regexp_count(_written(role, text), F.lit(TOKEN))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), tokens.alias("tokens"))
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("place", F.row_number().over(ordered))
    system = (F.col("place") == 1) & (F.col("role") == "system")
    led = F.first("role").over(so_far) == "system"
    head = F.when(led, F.first("tokens").over(so_far)).otherwise(0)
    end = F.sum(F.when(system, 0).otherwise(F.col("tokens"))).over(so_far)
    rows = rows.withColumn("room", budget - _END - head).withColumn("end", end)
    begin = F.when(system, 0).otherwise(F.col("end") - F.col("tokens"))
    step = F.greatest("room", F.lit(budget // 4))
    cell = F.floor(begin / step)
    # Even numbers are the windows between two multiples of the step, odd ones those of turns across one.
    across = F.col("end") > (cell + 1) * step
    rows = rows.withColumn("begin", begin).withColumn("window", 2 * cell + across.cast("int"))
    # The system turn opens the first window that holds another turn.
    first = F.coalesce(F.lead("window").over(ordered), "window")
    rows = rows.withColumn("window", F.when(system, first).otherwise(F.col("window")))
    # Other windows get it with their first new turn.
    again = led & (F.lag("window").over(ordered) != F.col("window"))
    rows = rows.withColumn("system", F.when(again, F.first("text").over(so_far)))
    rows = rows.withColumn("until", F.max("end").over(Window.partitionBy("conv_id", "window")))
    in_order = Window.partitionBy("conv_id").orderBy("place")

    def part(window: Column, repeated: bool, is_system: bool = False) -> Column:
        return F.struct(window.alias("window"), F.lit(repeated).alias("repeated"), F.lit(is_system).alias("is_system"))

    def repeats(k: int) -> Column:
        """The window that begins k turns later, if one does and has room from this turn on."""
        window, previous = F.lead("window", k).over(in_order), F.lead("window", k - 1).over(in_order)
        fits = F.lead("until", k).over(in_order) - F.col("begin") <= F.col("room")
        return F.when(~system & (window > previous) & fits, part(window, True))

    own = F.col("window")
    uses = F.array(part(own, False), F.when(F.col("system").isNotNull(), part(own, True, True)), *map(repeats, range(1, history + 1)))
    parts = rows.withColumn("uses", F.array_compact(uses)).withColumn("use", F.explode("uses"))
    is_system = F.col("use.is_system")
    parts = parts.select(
        "conv_id", "use.window", "use.repeated",
        F.when(is_system, 1).otherwise(F.col("place")).alias("place"),
        F.when(is_system, "system").otherwise(F.col("role")).alias("role"),
        F.when(is_system, F.col("system")).otherwise(F.col("text")).alias("text"),
    )
    parts = parts.select("conv_id", "window", "place", "repeated", "role", _head(F.col("role")).alias("head"), escaped(F.col("text")).alias("body"))
    parts = parts.withColumn("piece", F.concat("head", "body", F.lit("[/INST]")))
    earlier = Window.partitionBy("conv_id", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("piece")).over(earlier), F.lit(0)) + F.length("head")
    span = F.struct(start.alias("start"), F.length("body").cast("long").alias("length"))
    trained = (F.col("role") == "assistant") & ~F.col("repeated")
    parts = parts.select("conv_id", "window", "place", "piece", "repeated", F.when(trained, span).alias("span"))
    pieces = F.array_sort(F.collect_list(F.struct("place", "piece")))["piece"]
    return parts.groupBy("conv_id", "window").agg(
        F.concat(F.array_join(pieces, ""), F.lit("</s>")).alias("formatted"),
        F.count_if("repeated").alias("n_repeated"),
        F.array_sort(F.collect_list("span")).alias("loss"),
    )


def window_digests(windows: DataFrame) -> DataFrame:
    """Reads windows back: conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars per conversation.

    ``turns_sha256`` digests role and text of every turn, each followed by a line
    end; ``loss_sha256`` all texts under the loss mask, with nothing between.
    """
    pieces = F.split(F.regexp_replace("formatted", "</s>$", ""), "<s>")
    # The first piece is what stands before the first turn: nothing.
    fresh = F.filter(pieces, lambda _, i: i > F.col("n_repeated"))

    def turn(piece: Column) -> Column:
        role, text = F.substring_index(piece, "[INST]", 1), F.substring_index(piece, "[INST]", -1)
        return F.concat(unescaped(role), F.lit("\n"), unescaped(F.regexp_replace(text, r"\[/INST\]$", "")), F.lit("\n"))

    under = F.transform("loss", lambda s: unescaped(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    read = windows.select(
        "conv_id", "window", F.size(fresh).alias("n"), F.length("formatted").alias("chars"),
        F.array_join(F.transform(fresh, turn), "").alias("turns"), F.array_join(under, "").alias("loss"),
    )
    whole = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("window", "turns", "loss"))).alias("all"),
    )
    turns, loss = (F.array_join(F.col("all")[part], "") for part in ("turns", "loss"))
    return whole.select(
        "conv_id", "n_turns", F.sha2(turns, 256).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars",
    )
