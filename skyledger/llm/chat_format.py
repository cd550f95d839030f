"""Formatting conversations for instruction tuning, checked by reading them back.

A conversation becomes one text: ``<s>[INST] question [/INST] answer </s>`` and,
for other roles, ``[ROLE]name[TEXT] text [/ROLE]``. Texts may contain these marks
themselves. Each rendered conversation is parsed again and compared with its
turns; where they differ, or a mark stands inside a turn, the marks of its texts are
escaped with a backslash, and the result is read back once more. So every bare mark
in the result is the template's own. Everything runs as built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: A mark, with the backslashes by which a text's own marks differ from the template's.
_MARK = r"(/?INST\]|/?s>|/?ROLE\]|TEXT\])"
_TURN = r"(?s).*?( \[/INST\]| </s>| \[/ROLE\])"


def escaped(text: Column) -> Column:
    """Puts one more backslash into every mark inside ``text``."""
    return F.regexp_replace(text, r"([\[<])(\\*)" + _MARK, r"$1$2\\$3")


def unescaped(text: Column) -> Column:
    """Undoes ``escaped``."""
    return F.regexp_replace(text, r"([\[<])\\(\\*)" + _MARK, r"$1$2$3")


def rendered(turns: Column) -> Column:
    """One text of an array of turns with ``role`` and ``text``."""
    def turn(item: Column) -> Column:
        role, text = item["role"], item["text"]
        return (F.when(role == "user", F.concat(F.lit("<s>[INST] "), text, F.lit(" [/INST]")))
                .when(role == "assistant", F.concat(F.lit(" "), text, F.lit(" </s>")))
                .otherwise(F.concat(F.lit("[ROLE]"), role, F.lit("[TEXT] "), text, F.lit(" [/ROLE]"))))

    return F.array_join(F.transform(turns, turn), "")


def parsed(formatted: Column) -> Column:
    """Turns of a rendered conversation: ``role``, ``text`` and the rendered ``piece`` they came from."""
    def turn(piece: Column) -> Column:
        inner = lambda before, after: F.substring(piece, F.lit(before + 1), F.length(piece) - F.lit(before + after))
        split = F.instr(piece, "[TEXT] ")
        other = F.substring(piece, split + 7, F.length(piece) - split - 6 - 8)
        role = (F.when(piece.endswith(" [/INST]"), F.lit("user")).when(piece.endswith(" </s>"), F.lit("assistant"))
                .otherwise(unescaped(F.substring(piece, F.lit(7), split - 7))))
        text = (F.when(piece.endswith(" [/INST]"), inner(10, 8)).when(piece.endswith(" </s>"), inner(1, 5)).otherwise(other))
        return F.struct(role.alias("role"), unescaped(text).alias("text"), F.length(piece).alias("length"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), turn)


def _same(read: Column, turns: Column) -> Column:
    return F.transform(read, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))) == turns


def format_conversations(messages: DataFrame) -> DataFrame:
    """One training text per conversation: ``conv_id``, ``formatted``, ``turns``, ``loss_spans``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by
    ``turn``, nulls last, and equal ones by role and text. A null role or text is
    empty. ``turns`` are read back from ``formatted``. ``loss_spans`` are the begin and
    length, in characters, of the answers a model learns from. A conversation that
    can't be read back, which the escaping rules out, fails the job.
    """
    order = F.struct(F.col("turn").isNull().alias("last"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text"))
    turns = F.transform(F.array_sort(F.collect_list(order)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    plain = messages.groupBy("conv_id").agg(turns.alias("source")).withColumn("plain", rendered(F.col("source")))
    safe = F.transform("source", lambda t: F.struct(
        F.when(t["role"].isin("user", "assistant"), t["role"]).otherwise(escaped(t["role"])).alias("role"),
        escaped(t["text"]).alias("text")))
    clean = _same(parsed(F.col("plain")), F.col("source")) & (safe == F.col("source"))
    done = (plain.withColumn("formatted", F.when(clean, F.col("plain")).otherwise(rendered(safe)))
            .withColumn("read", parsed(F.col("formatted"))))
    checked = F.when(_same(F.col("read"), F.col("source")), F.col("read")).otherwise(
        F.raise_error(F.concat(F.lit("Conversation can't be read back: "), F.col("conv_id").cast("string"))))
    none = F.array().cast("array<struct<start:int,length:int>>")
    walked = F.aggregate("turns", F.struct(F.lit(0).alias("end"), none.alias("spans")), lambda at, t: F.struct(
        (at["end"] + t["length"]).alias("end"),
        F.when(t["role"] != "assistant", at["spans"]).otherwise(F.concat(at["spans"], F.array(F.struct(
            (at["end"] + 1).alias("start"), (t["length"] - 6).alias("length"))))).alias("spans")))
    return (done.select("conv_id", "formatted", checked.alias("turns"))
            .select("conv_id", "formatted", "turns", walked["spans"].alias("loss_spans")))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Length and digests of each formatted conversation, of its turns and of the text under the loss mask."""
    learned = F.array_join(F.transform("loss_spans", lambda s: unescaped(
        F.substring(F.col("formatted"), s["start"] + 1, s["length"]))), "")
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (format_conversations(messages).withColumn("learned", learned)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
