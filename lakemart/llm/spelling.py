"""Spelling variants: words one edit apart, grouped under their most frequent form.

The words form a trie whose edges are a table. Each word walks it with a frontier of states
(word, position, node, edits) that Spark joins with the edges level by level. States without an edit
lie on the word's own path. One that leaves it has used the edit and must then follow the word
exactly; where it ends with the word, the word there is a neighbour. Words are walked forwards and backwards, each time
from their middle on, because a single edit leaves one half of a word as it is. So the walks skip
the crowded first levels of the trie.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.columns import stored, text_or_empty, written

SHORTEST, FEWEST, TIMES = 7, 2, 10
#: Letters of the first 256 characters, the capitals A-Z as small ones; all others separate words.
LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256)
)


def letter_runs(text: str) -> list[bytes]:
    """The runs of letters A-Z, a-z and U+00C0 to U+00FF in a text, in Latin-1, with A-Z as small letters."""
    return text.encode("latin-1", "replace").translate(LETTERS).split()


def count_words(documents: DataFrame, text: str = "text", shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """(``word``, ``n``): runs of letters of at least ``shortest`` characters that occur ``fewest`` times
    or more in all texts together. A null text has none. Each task adds up its own texts first."""
    most = 500_000

    def count(batches):
        counts: Counter = Counter()

        def rows():
            words = [word.decode("latin-1") for word in counts]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                counts.update([run for run in letter_runs(value.as_py()) if len(run) >= shortest])
                if len(counts) > most:
                    yield rows()
                    counts.clear()
        yield rows()

    found = documents.select(text_or_empty(text).alias("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def _between(string: str | Column, start: Column, end: Column) -> Column:
    return F.substring(string, start + 1, end - start)


def trie(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The edge table of the words' two tries, and each word's states without an edit in both.

    A node is a hash of the letters up to it. Only those where words part or end have a row;
    between them an edge carries several letters as its ``label``. ``ends`` is the word that ends at
    the edge's ``child``, if one does, with its count.
    """
    ways = F.inline(F.array(*[F.struct(F.lit(b).alias("backwards"), s.alias("s")) for b, s in ((False, F.col("word")), (True, F.reverse("word")))]))
    words = words.select("n", F.length("word").alias("length"), ways)

    def node(p: Column) -> Column:
        return F.xxhash64("backwards", F.substring("s", F.lit(1), p))

    # A neighbour may be one letter longer, so its edges start half a letter before its own middle.
    first = F.floor((F.col("length") - 1) / 2).cast("int")
    through = words.select("*", F.explode(F.sequence(first, "length")).alias("p")).withColumn("node", node(F.col("p")))
    after = F.substring("s", F.col("p") + 1, F.lit(1))
    parting = through.groupBy("node").agg(F.min(after).alias("low"), F.max(after).alias("high")).where("low < high").select("node")
    paths = written(
        through.join(parting, "node").groupBy("backwards", "s", "length", "n").agg(F.sort_array(F.collect_list("p")).alias("stops"))
    )
    hops = F.transform("stops", lambda p, i: F.struct(p.alias("p"), F.coalesce(F.get("stops", i + 1), "length").alias("q")))
    edges = (
        paths.select("*", F.inline(hops))
        .where("p < q")
        .select(
            node(F.col("p")).alias("node"),
            _between("s", F.col("p"), F.col("q")).alias("label"),
            node(F.col("q")).alias("child"),
            "length",
            F.when(F.col("q") == F.col("length"), F.struct(F.col("s").alias("near"), F.col("n").alias("near_n"))).alias("ends"),
        )
        .groupBy("node", "label", "child")
        .agg(F.min("length").alias("least"), F.max("length").alias("most"), F.max("ends").alias("ends"))
    )
    edges = edges.select("*", F.substring("label", 1, 1).alias("head"), F.substring("label", F.lit(2), F.length("label")).alias("tail"))
    late = F.filter("stops", lambda p: p >= F.floor(F.col("length") / 2))
    states = paths.select("*", F.explode(late).alias("p"))
    rest = _between("s", F.col("p"), F.col("length"))
    return edges, states.select("backwards", "s", "n", "length", node(F.col("p")).alias("node"), rest.alias("rest"))


def neighbours(words: DataFrame) -> DataFrame:
    """(``word``, ``n``, ``near``, ``near_n``): all pairs of ``words`` (``word``, ``n``) that differ by exactly one
    inserted, deleted or replaced character, in both directions. Words are distinct and have at
    least two characters.

    A state's position is kept as the ``rest`` of the word from there on. It leaves the word's path by
    an edge whose first letter stands for the word's next one, or for one that the word lacks; the
    neighbour's ``length`` is known from then on, and edges that lead to no such word are left out. So
    are states that none of the next edges, whose first letters are the ``heads``, would take further.
    """
    edges, own = trie(words)
    edges = written(edges)
    beyond = edges.groupBy(F.col("node").alias("child")).agg(F.array_join(F.collect_set("head"), "").alias("heads"))
    edges = written(edges.join(beyond, "child", "left"))
    all_of_it, size = F.length("rest"), F.length("label")
    replaced = (F.col("rest") != "") & F.substring("rest", F.lit(2), all_of_it).startswith(F.col("tail"))
    replaced &= F.col("length").between(F.col("least"), F.col("most"))
    inserted = F.col("rest").startswith(F.col("tail")) & (F.col("length") + 1).between(F.col("least"), F.col("most"))
    left = own.join(edges, "node").where(~F.col("rest").startswith(F.col("head")) & (replaced | inserted))
    ways = F.array_compact(
        F.array(
            F.when(replaced, F.struct(size.alias("used"), F.lit(0).alias("more"))),
            F.when(inserted, F.struct((size - 1).alias("used"), F.lit(1).alias("more"))),
        )
    )
    state = ["backwards", "s", "n"]
    onward = [F.col("child").alias("node"), "ends", "heads", F.substring("rest", F.col("used") + 1, all_of_it).alias("rest")]
    useful = F.when(F.col("rest") == "", F.col("ends").isNotNull()).otherwise(F.col("heads").contains(F.substring("rest", 1, 1)))
    moved = left.select("*", F.inline(ways)).select(*state, (F.col("length") + F.col("more")).alias("length"), *onward)
    frontier, found = written(moved.where(useful).drop("heads")), []
    while True:
        found.append(frontier.where("rest = '' and ends is not null"))
        going = frontier.where("rest != ''").drop("ends").withColumn("head", F.substring("rest", 1, 1))
        fitting = F.col("rest").startswith(F.col("label")) & F.col("length").between(F.col("least"), F.col("most"))
        ahead = going.join(edges, ["node", "head"]).where(fitting).withColumn("used", size)
        frontier = written(ahead.select(*state, "length", *onward).where(useful).drop("heads"))
        if frontier.isEmpty():
            break

    def word(s: str) -> Column:
        return F.when(F.col("backwards"), F.reverse(s)).otherwise(F.col(s))

    pairs = words.select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n")).limit(0)
    for hits in found:
        one, other = (word("s"), F.col("n")), (word("ends.near"), F.col("ends.near_n"))
        both = [F.struct(*[c.alias(name) for c, name in zip(a + b, pairs.columns)]) for a, b in ((one, other), (other, one))]
        pairs = pairs.union(hits.select(F.inline(F.array(*both))))
    # Dealt out by word, so that neither the distinct nor a count for each word shuffles them again.
    return pairs.repartition("word").distinct()


def group_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """(``word``, ``n``, ``n_near``, ``form``, ``form_n``, ``root``) for every row of ``words`` (``word``, ``n``).

    ``n_near`` counts the words one edit away. ``form`` is the most frequent of them (of equally
    frequent ones the smallest), if it is at least ``times`` as frequent as the word, else null;
    ``root`` is reached by following forms from the word to the last. Counts grow ``times``-fold
    with each form, so there are few steps. ``times`` must be over 1.
    """
    words = stored(words)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = neighbours(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = words.join(near, "word", "left").withColumn("form_n", -F.col("best.less"))
    valid = F.col("form_n") >= times * F.col("n")
    forms = stored(
        joined.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(valid, F.col("best.near")).alias("form"),
            F.when(valid, F.col("form_n")).alias("form_n"),
        )
    )
    onward = forms.where("form is not null").select(F.col("word").alias("root"), F.col("form").alias("next"))
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if roots.where("next is not null").isEmpty():
            break
        roots = roots.drop("next")
    return forms.join(roots.select("word", "root"), "word", "left").withColumn("root", F.coalesce("root", "word"))
