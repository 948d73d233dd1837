"""Several different token sequences for a text, drawn without replacement, and the way back.

A vocabulary cuts a text in many ways.  Each way is a path through a lattice of
pieces, with a probability that falls with the pieces' ranks in the vocabulary.
Adding Gumbel noise to the log-probabilities of all paths and taking the ``k``
largest draws ``k`` of them without replacement.  That needs no list of paths:
the largest value of a whole set of paths can be drawn from the set's mass, and
the search always opens the set with the largest value.  Opening a set draws its
best path and leaves one smaller set for each step where a path may turn off.

Texts of a batch are searched together, in arrays with an entry for each
character.  Random numbers come from the row's key and the position, so a row
gets the same sequences wherever it is processed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ticktier.llm.tables import read_table
from ticktier.llm.vocabularies import vocabulary_path

SAMPLES = 2
SPACE = "▁"
#: Characters that are searched together, and lattice positions of words that a worker remembers.
CHARS_AT_ONCE = 1 << 20
KNOWN_POSITIONS = 2_000_000
#: A byte of a character that the vocabulary lacks weighs as much as a piece of this rank.
BYTE_RANK = 1 << 17
#: Sets of paths with a log-mass above ``NEAR`` always get a larger value than those below ``FAR``: the noise
#: of a random number of 53 bits lies between -3.7 and 37.5.
NEAR, FAR = -50.0, -100.0


class Vocabulary:
    """Pieces as a trie in sorted arrays, with log-weights that fall with the rank as word counts do."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        self.pieces: list[bytes] = []
        self.bytes = np.zeros(256, dtype=np.int32)
        edges: dict[tuple[int, int], int] = {}
        ends = {}
        self.longest = 1
        for i in range(processor.vocab_size()):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.pieces.append(bytes([int(piece[3:5], 16)]))
                self.bytes[self.pieces[-1][0]] = i
                continue
            ordinary = not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i))
            self.pieces.append(piece.replace(SPACE, " ").encode() if ordinary else b"")
            if ordinary:
                node = 0
                for c in piece:
                    node = edges.setdefault((node, ord(c)), len(edges) + 1)
                ends[node] = i
                self.longest = max(self.longest, len(piece))
        keys = np.array([node << 21 | c for node, c in edges], dtype=np.int64)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.child = np.append(np.fromiter(edges.values(), dtype=np.int64)[order], 0)
        self.goes_on = np.zeros(len(edges) + 1, dtype=bool)
        self.goes_on[[node for node, _ in edges]] = True
        #: Where the edges from the root are, by character; the last entry stands for all higher characters.
        self.first_edge = np.searchsorted(self.keys, np.arange(max(c for node, c in edges if not node) + 2))
        self.piece = np.full(len(edges) + 1, -1, dtype=np.int32)
        self.piece[list(ends)] = list(ends.values())
        self.weight = -np.log(np.arange(len(self.pieces)) + 3.0)

    def decode(self, ids: list[int]) -> str:
        """The text of a token sequence."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")[1:]


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The whole numbers from each start on, as many as its length says."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class Lattice:
    """Steps from each position of the words met so far, longest first, in flat arrays."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, int] = {}
        self.starts = self.lengths = self.uses = np.zeros(0, dtype=np.int64)
        self.chars = self.begin = self.count = np.zeros(0, dtype=np.int32)
        # Of each step: its piece (-1: the character's bytes), its length, its chance, that of all others, and of all up to it.
        self.ids = self.length = np.zeros(0, dtype=np.int32)
        self.chance = self.others = self.up_to = np.zeros(0, dtype=np.float32)

    def forget_rare(self) -> None:
        """Keep the words met most often, up to half of the table, and forget the others."""
        words, order = list(self.words), np.argsort(-self.uses, kind="stable")
        order = order[(np.cumsum(self.lengths[order]) <= KNOWN_POSITIONS // 2) & (self.uses[order] > 1)]
        self.words = {words[i]: n for n, i in enumerate(order.tolist())}
        places = runs(self.starts[order], self.lengths[order])
        steps = runs(self.begin[places], self.count[places])
        for names, kept in {("uses", "lengths"): order, ("chars", "count"): places, ("ids", "length", "chance", "others", "up_to"): steps}.items():
            for name in names:
                setattr(self, name, getattr(self, name)[kept])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.begin = (np.cumsum(self.count) - self.count).astype(np.int32)

    def extend(self, name: str, more: np.ndarray) -> None:
        """Append to an array, with room to spare, so that it is seldom copied."""
        old = getattr(self, name)
        size, room = len(old) + len(more), old.base if old.base is not None else old
        if size > len(room):
            room = np.empty(size + size // 4, dtype=old.dtype)
            room[: len(old)] = old
        room[len(old) : size] = more
        setattr(self, name, room[:size])

    def numbers(self, words: list[str]) -> np.ndarray:
        """The number of each word, -1 for those not known."""
        return np.fromiter(map(self.words.get, words, repeat(-1)), dtype=np.int64, count=len(words))

    def look_up(self, words: list[str], uses: np.ndarray | None = None) -> np.ndarray:
        """The number of each word, after adding those that are new; ``uses`` says how often each is met, once if not given."""
        found = self.numbers(words)
        new = np.flatnonzero(found < 0)
        if len(new) and len(self.chars) > KNOWN_POSITIONS:
            self.forget_rare()
            found = self.numbers(words)
            new = np.flatnonzero(found < 0)
        if len(new):
            unknown = [words[i] for i in new.tolist()]
            self.add(list(dict.fromkeys(unknown)))
            found[new] = self.numbers(unknown)
        self.uses += np.bincount(found, uses, minlength=len(self.uses)).astype(np.int64)
        return found

    def add(self, words: list[str]) -> None:
        lengths = np.fromiter(map(len, words), dtype=np.int64)
        chars = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").astype(np.int64)
        to_go = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(chars))
        at, length, ids, weight = self.steps(chars, to_go)
        # What all ways from a position to the end of its word weigh, from the last position back.
        order = np.argsort(to_go[at] << 40 | at << 6 | self.vocabulary.longest - length)
        at, length, ids, weight = at[order], length[order], ids[order], weight[order]
        firsts = np.flatnonzero(np.diff(at, prepend=-1))
        groups = np.append(np.flatnonzero(np.diff(to_go[at], prepend=0)), len(at))
        total = np.zeros(len(chars) + 1)
        inside = length < to_go[at]
        for a, b in zip(groups[:-1], groups[1:], strict=True):
            ways = weight[a:b] + np.where(inside[a:b], total[at[a:b] + length[a:b]], 0.0)
            own = firsts[np.searchsorted(firsts, a) : np.searchsorted(firsts, b)] - a
            top = np.maximum.reduceat(ways, own)
            sizes = np.diff(own, append=b - a)
            sums = top + np.log(np.add.reduceat(np.exp(ways - np.repeat(top, sizes)), own))
            total[at[a:b][own]] = sums
            weight[a:b] = ways - np.repeat(sums, sizes)
        chance = np.exp(weight)
        counts = np.diff(firsts, append=len(at))
        # Added up within each position alone, so that a word gets the same bounds in any company.
        up_to, nth = chance.copy(), np.arange(len(at)) - np.repeat(firsts, counts)
        by_nth = np.argsort(nth.astype(np.uint16), kind="stable")
        turns = np.searchsorted(nth[by_nth], np.arange(1, counts.max(initial=1) + 1))
        for a, b in zip(turns[:-1], turns[1:], strict=True):
            up_to[by_nth[a:b]] += up_to[by_nth[a:b] - 1]
        up_to[firsts + counts - 1] = 2.0
        begin, count = np.zeros((2, len(chars)), dtype=np.int64)
        begin[at[firsts]], count[at[firsts]] = firsts, counts

        first = len(self.words)
        self.words.update(zip(words, range(first, first + len(words)), strict=True))
        for name, more in {
            "uses": np.zeros(len(words)), "starts": len(self.chars) + np.cumsum(lengths) - lengths, "lengths": lengths,
            "begin": len(self.ids) + begin, "count": count, "chars": chars,
            "ids": ids, "length": length, "chance": chance, "others": 1 - chance, "up_to": up_to,
        }.items():
            self.extend(name, more)

    def steps(self, chars: np.ndarray, to_go: np.ndarray) -> tuple[np.ndarray, ...]:
        """All steps inside words: position, length, piece and log-weight."""
        v, found = self.vocabulary, []
        at, node = np.arange(len(chars)), np.zeros(len(chars), dtype=np.int64)
        for n in range(v.longest):
            inside = n < to_go[at]
            at, node = at[inside], node[inside]
            if n:
                on = v.goes_on[node]
                at, node = at[on], node[on]
            key = node << 21 | chars[at + n]
            edge = np.searchsorted(v.keys, key) if n else v.first_edge[np.minimum(key, len(v.first_edge) - 1)]
            known = v.keys[edge] == key
            at, node = at[known], v.child[edge[known]]
            piece = v.piece[node]
            ends = piece >= 0
            found.append((at[ends], np.full(ends.sum(), n + 1), piece[ends], v.weight[piece[ends]]))
            if not n:
                lacking = np.setdiff1d(np.arange(len(chars)), at[ends], assume_unique=True)
                code = chars[lacking]
                size = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
                one = np.ones_like(lacking)
                found.append((lacking, one, -one, -np.log(BYTE_RANK) * size))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def uniform(keys: np.ndarray, salt: int) -> np.ndarray:
    """Numbers between 0 and 1 that depend on unsigned ``keys`` and ``salt`` alone (SplitMix64)."""
    x = keys + np.uint64(0x9E3779B97F4A7C15 * (salt + 1) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54


def parted(text: str) -> str:
    """The text with a single space between words; further spaces are marked, as parts of the word that follows them.

    Pieces never run from a word into a space.
    """
    text = text.replace(SPACE, " ")
    return re.sub("(?<= ) ", SPACE, " " + text)[1:] if "  " in text or text.startswith(" ") else text


def words_of(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different words of some texts, each with the spaces before it; which word stands at each place; words of each text."""
    split = pc.split_pattern(pa.array([parted(t) if t else None for t in texts], pa.large_string()), " ")
    coded = split.flatten().dictionary_encode()
    counts = pc.fill_null(pc.list_value_length(split), 0)
    return [SPACE + w for w in coded.dictionary.to_numpy(zero_copy_only=False).tolist()], coded.indices.to_numpy(), counts.to_numpy()


class Search:
    """Draws paths for the texts of a batch, best first."""

    def __init__(self, lattice: Lattice, texts: list[str], keys: np.ndarray):
        words, which, counts = words_of(texts)
        word = lattice.look_up(words, np.bincount(which, minlength=len(words)))[which]
        lengths = lattice.lengths[word]
        self.lattice = lattice
        self.size = int(lengths.sum())
        self.word_at = np.cumsum(lengths) - lengths
        self.word_end = self.word_at + lengths
        self.word_text = np.repeat(np.arange(len(texts)), counts)
        self.at = np.arange(self.size) + np.repeat(lattice.starts[word] - self.word_at, lengths)
        self.text = np.repeat(self.word_text, lengths)
        self.texts = len(texts)
        self.first = np.searchsorted(self.text, np.arange(self.texts))
        self.keys = keys.astype(np.uint64)

    def random(self, place: np.ndarray, salt: int) -> np.ndarray:
        text = self.text[place]
        offset = (place - self.first[text]).astype(np.uint64)
        return uniform(self.keys[text] ^ (offset * np.uint64(0xD6E8FEB86659FD93)), salt)

    def walk(self, now: np.ndarray, end: np.ndarray, salt: int, steps: np.ndarray) -> None:
        """Walk from the places ``now`` to the ends of their words; notes the step taken at each place in ``steps``."""
        up_to, length = self.lattice.up_to, self.lattice.length
        while len(now):
            step, u = self.lattice.begin[self.at[now]], self.random(now, salt).astype(np.float32)
            more = np.flatnonzero(u >= up_to[step])
            while len(more):
                step[more] += 1
                more = more[u[more] >= up_to[step[more]]]
            steps[now] = step
            now = now + length[step]
            inside = now < end
            now, end = now[inside], end[inside]

    def open_steps(self, place: np.ndarray, barred: np.ndarray) -> np.ndarray:
        """Chances of the steps from each place, by their order, with 0 for those that are barred."""
        order = np.arange(self.lattice.vocabulary.longest)
        at = self.at[place, None]
        there = (order < self.lattice.count[at]) & (barred[:, None] >> order & 1 == 0)
        step = np.minimum(self.lattice.begin[at] + order, len(self.lattice.chance) - 1)
        return np.where(there, self.lattice.chance[step], 0).astype(np.float64)

    def paths(self, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each of ``k`` draws: the places that paths pass, steps taken there, log-probability and noisy value by text.

        The value is minus infinity where a text has no further path.  One more
        draw than asked for comes last, with the value alone: the threshold.
        """
        lattice = self.lattice
        value = -np.log(-np.log(uniform(self.keys, 1)))
        steps = np.full(self.size, -1, dtype=np.int64)
        self.walk(self.word_at, self.word_end, 2, steps)
        turn, barred = self.first - 1, np.zeros(self.texts, dtype=np.int64)
        drawn, sets, far = [], [], np.full(self.texts, -np.inf)
        for draw in range(k):
            path = np.flatnonzero(steps >= 0)
            taken, text = steps[path], self.text[path]
            drawn.append((path, taken, text))
            log_chance = np.log(lattice.chance[taken].astype(np.float64))
            running = np.concatenate([[0.0], np.cumsum(log_chance)])
            bounds = np.append(np.searchsorted(path, self.first), len(path))
            yield path, taken, running[bounds[1:]] - running[bounds[:-1]], value
            # The sets that this path leaves: the same up to a step, and another step there.
            before = running[:-1] - running[bounds[:-1]][text]
            if not draw:
                # Where enough sets are near, those that are far can't be among the largest.
                near = np.flatnonzero(before > NEAR)
                near = near[before[near] + np.log(np.maximum(lattice.others[taken[near]], 1e-30)) > NEAR]
                far[np.bincount(text[near], minlength=self.texts) >= k] = FAR
            new = np.flatnonzero(before > far[text])
            new = new[(path[new] >= turn[text[new]]) & (value[text[new]] > -np.inf)]
            at, text, taken, before = path[new], text[new], taken[new], before[new]
            bars, left = 1 << (taken - lattice.begin[self.at[at]]), lattice.others[taken].astype(np.float64)
            again = np.flatnonzero(at == turn[text])
            bars[again] |= barred[text[again]]
            left[again] = self.open_steps(at[again], bars[again]).sum(axis=1)
            some = left > 0
            at, text, bars, mass = at[some], text[some], bars[some], before[some] + np.log(left[some])
            noise = np.log(-np.log(self.random(at, 10 + 2 * draw)))
            sets.append((text, at, bars, np.full(len(at), draw), -np.logaddexp(-value[text], noise - mass)))
            value, best, sets = self.take_best(sets)
            if draw + 1 == k:
                break
            # The best set's path: its parent's up to the turn, a step that isn't barred, then anything.
            text, at, bars, parent, _ = best
            turn, barred, origin = np.full(self.texts, -1), np.zeros(self.texts, dtype=np.int64), np.full(self.texts, -1)
            turn[text], barred[text], origin[text] = at, bars, parent
            steps = np.full(self.size, -1, dtype=np.int64)
            for i, (path, taken, text) in enumerate(drawn):
                kept = (path < turn[text]) & (origin[text] == i)
                steps[path[kept]] = taken[kept]
            up_to = np.cumsum(self.open_steps(at, bars), axis=1)
            u = self.random(at, 1000 + draw) * up_to[:, -1]
            steps[at] = lattice.begin[self.at[at]] + (u[:, None] >= up_to).sum(axis=1)
            now, end = at + lattice.length[steps[at]], self.word_end[np.searchsorted(self.word_at, at, "right") - 1]
            later = (self.word_at > turn[self.word_text]) & (turn[self.word_text] >= 0)
            now, end = np.append(now[now < end], self.word_at[later]), np.append(end[now < end], self.word_end[later])
            self.walk(now, end, 11 + 2 * draw, steps)
        yield np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(self.texts), value

    def take_best(self, sets: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, tuple, list]:
        """The largest value of each text, the sets that have it, and the other sets."""
        sets = [np.concatenate(x) for x in zip(*sets, strict=True)]
        text, values = sets[0], sets[-1]
        value = np.full(self.texts, -np.inf)
        np.maximum.at(value, text, values)
        best = np.flatnonzero(values == value[text])
        best = best[np.unique(text[best], return_index=True)[1]]
        rest = np.ones(len(text), dtype=bool)
        rest[best] = False
        return value, tuple(x[best] for x in sets), [tuple(x[rest] for x in sets)]

    def tokens(self, path: np.ndarray, taken: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a draw, and where each text's begin and end."""
        ids = self.lattice.ids[taken]
        lacking = np.flatnonzero(ids < 0)
        count = np.ones(len(ids), dtype=np.int64)
        letters, which = np.unique(self.lattice.chars[self.at[path[lacking]]], return_inverse=True)
        spelled = [self.lattice.vocabulary.bytes[list(chr(c).encode())] for c in letters]
        count[lacking] = np.array([len(s) for s in spelled], dtype=np.int64)[which]
        out = np.repeat(ids, count)
        at = np.cumsum(count) - count
        for i, s in enumerate(spelled):
            out[at[lacking[which == i], None] + np.arange(len(s))] = s
        bounds = np.append(np.searchsorted(path, self.first), len(path))
        return out, np.append(at, len(out))[bounds]


@lru_cache(maxsize=1)
def _lattice(model: bytes) -> Lattice:
    """One lattice for each worker process, with the words it has met."""
    return Lattice(Vocabulary(model))


SAMPLED = "row_key long, sample int, log_prob double, inclusion double, ids array<int>"


def sampled_batch(lattice: Lattice, keys: list[int | None], texts: list[str], k: int) -> Iterator[pa.RecordBatch]:
    """The draws for some texts, without those of texts that have no further path."""
    search = Search(lattice, texts, np.array([key or 0 for key in keys], dtype=np.int64))
    draws = list(search.paths(k))
    threshold = draws[-1][3]
    for sample, (path, taken, log_prob, value) in enumerate(draws[:-1]):
        ids, bounds = search.tokens(path, taken)
        with np.errstate(over="ignore"):
            inclusion = -np.expm1(-np.exp(log_prob - threshold))
        columns = [
            pa.array(keys, pa.int64()),
            pa.array(np.full(len(texts), sample, dtype=np.int32)),
            pa.array(log_prob),
            pa.array(inclusion),
            pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32))),
        ]
        batch = pa.RecordBatch.from_arrays(columns, ["row_key", "sample", "log_prob", "inclusion", "ids"])
        yield batch.filter(pa.array(value > -np.inf))


def sample_segmentations(df: DataFrame, model: bytes, k: int = SAMPLES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Up to ``k`` different token sequences for each row: ``row_key``, ``sample`` (from 0), ``log_prob``, ``inclusion``, ``ids``.

    ``inclusion`` is the chance that the sequence is among the ``k``, given the
    threshold that the draws had to pass; weights of one over it make sums over
    samples unbiased.  Texts that can only be cut in fewer ways have fewer rows
    with an inclusion of 1; a null or empty text has one, without tokens.
    Repeated rows get the same samples, as do rows with an equal key and text.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(model)
        for batch in batches:
            keys, texts, held = [], [], 0
            for row_key, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                keys.append(row_key)
                texts.append(body.as_py() or "")
                held += len(texts[-1])
                if held > CHARS_AT_ONCE:
                    yield from sampled_batch(lattice, keys, texts, k)
                    keys, texts, held = [], [], 0
            if keys:
                yield from sampled_batch(lattice, keys, texts, k)

    return df.select(F.col(key).cast("long"), F.col(text)).mapInArrow(sample, SAMPLED)


def decode_tokens(df: DataFrame, model: bytes, ids: str = "ids") -> DataFrame:
    """``df`` with the ``text`` of its token ids, replacing a column of that name; null ids give a null text."""

    @F.pandas_udf("string")
    def decode(rows):
        vocabulary = _lattice(model).vocabulary
        return rows.map(lambda r: None if r is None else vocabulary.decode(r))

    return df.withColumn("text", decode(ids))


def document_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampled token sequences of every document."""
    with open(vocabulary_path("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return sample_segmentations(docs, model).withColumnRenamed("row_key", "doc_id")
