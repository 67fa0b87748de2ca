"""Digit vectors packed into 64-bit words, and distances between them.

A vector of `dim` digits 0-9 is stored as four bit planes (bit 0 to bit 3 of each
digit), each plane cut into 64-bit words.  For vectors of 0/1 digits only the
first plane is non-zero and the squared Euclidean distance is the number of
differing bits, a sum of `bit_count(q ^ s)` over the words.  For other digits

    sum (q - s)^2 = sum q^2 + sum s^2 - 2 * sum_{a,b} 2^(a+b) * bit_count(Q_a & S_b)

where `Q_a` is plane `a` of the query.  Every term is a scalar bigint expression,
so the pair loop stays inside whole-stage code generation; the common 0/1 case
is kept to a few terms so that the generated loop stays small enough for the
JIT compiler.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD_BITS = 64
PLANES = 4


def n_words(dim: int) -> int:
    return (dim + WORD_BITS - 1) // WORD_BITS


def word_fields(dim: int) -> list[str]:
    return [f"p{a}_{w}" for a in range(PLANES) for w in range(n_words(dim))]


def packed_type(dim: int) -> T.StructType:
    fields = [
        T.StructField("binary", T.BooleanType()),
        T.StructField("sq", T.LongType()),
        T.StructField("ones", T.IntegerType()),
        T.StructField("digits", T.StringType()),
    ]
    fields += [T.StructField(name, T.LongType()) for name in word_fields(dim)]
    return T.StructType(fields)


def packer(dim: int):
    """A numpy function packing a pandas Series of `dim`-digit strings into a DataFrame.

    The function only closes over plain numbers and imports what it needs, so
    it is shipped to the Python workers by value and does not need this package
    installed there.
    """
    nw, planes, word_bits = n_words(dim), PLANES, WORD_BITS
    names = [f.name for f in packed_type(dim).fields]

    def pack(digits):
        import numpy as np
        import pandas as pd

        n = len(digits)
        if n == 0:
            return pd.DataFrame({name: pd.Series([], dtype=object) for name in names})
        raw = np.frombuffer("".join(digits.tolist()).encode("ascii"), dtype=np.uint8).reshape(n, dim) - ord("0")
        d = raw.astype(np.int32)
        binary = (raw <= 1).all(axis=1)
        out = {
            "binary": binary,
            "sq": np.einsum("ij,ij->i", d, d).astype(np.int64),
            "ones": (raw != 0).sum(axis=1).astype(np.int32),
            "digits": pd.Series(np.where(binary, None, digits.to_numpy(dtype=object)), dtype=object),
        }
        for a in range(planes):
            bits = np.zeros((n, nw * word_bits), dtype=np.uint8)
            if a == 0 or not binary.all():
                full = (nw - 1) * word_bits
                bits[:, :full] = raw[:, :full] >> a & 1
                bits[:, full - dim:] = raw[:, full:] >> a & 1  # the last word holds its digits in its lowest bits
            words = np.packbits(bits, axis=1).view(">i8").astype(np.int64)
            for w in range(nw):
                out[f"p{a}_{w}"] = words[:, w]
        return pd.DataFrame(out)

    return pack


def pack_digits(digits: Column | str, dim: int) -> Column:
    """Pack a string of exactly `dim` ASCII digits into a struct of bit-plane words.

    Fields: `binary` (every digit is 0 or 1), `sq` (sum of squared digits),
    `ones` (non-zero digits), `digits` (the string itself, kept only when it
    has digits above 1) and the words `p{plane}_{word}`, the first digit in the
    highest bit.  Packing runs once per row as an Arrow-batched pandas UDF over
    numpy; the pair loop then works on the words only.
    """
    s = F.col(digits) if isinstance(digits, str) else digits
    return F.pandas_udf(packer(dim), packed_type(dim))(s)


def stored_words(vector: str, dim: int) -> Column:
    """The digits of a packed vector as an array: one word for each 64 digits of a 0/1 vector, four for others.

    Equal arrays mean equal digits.
    """
    words = [F.col(f"{vector}.{name}") for name in word_fields(dim)]
    return F.when(F.col(f"{vector}.binary"), F.array(*words[:n_words(dim)])).otherwise(F.array(*words))


def vector_of_words(words: str, squares: str, dim: int) -> Column:
    """The packed vector that `stored_words` stored; `squares` is the column with its `sq`."""
    binary = F.size(words) == n_words(dim)
    fields = [F.coalesce(F.get(words, F.lit(i)), F.lit(0).cast("bigint")).alias(name) for i, name in enumerate(word_fields(dim))]
    return F.struct(binary.alias("binary"), F.col(squares).alias("sq"), *fields)


def digits_of_words(words: str, dim: int) -> Column:
    """The digit string that `stored_words` stored."""
    width, word_bits = n_words(dim), WORD_BITS

    def unpack(packed):
        import numpy as np
        import pandas as pd

        out = []
        for w in packed:
            bits = np.unpackbits(np.asarray(w, dtype=">i8").view(np.uint8)).reshape(-1, width, word_bits)
            last = dim - (width - 1) * word_bits  # the last word holds its digits in its lowest bits
            planes = np.concatenate([bits[:, :-1].reshape(len(bits), -1), bits[:, -1, -last:]], axis=1)
            digits = (planes << np.arange(len(planes), dtype=np.uint8)[:, None]).sum(axis=0) + ord("0")
            out.append(digits.astype(np.uint8).tobytes().decode("ascii"))
        return pd.Series(out, dtype=object)

    return F.pandas_udf(unpack, "string")(F.col(words))


def pack_bits(bits: list[Column]) -> Column:
    """Pack a list of 0/1 integer columns (at most 64 per word) into the same struct layout."""
    dim = len(bits)
    words = []
    for w in range(n_words(dim)):
        chunk = bits[w * WORD_BITS:(w + 1) * WORD_BITS]
        width = len(chunk)
        terms = [F.shiftleft(b.cast("bigint"), width - 1 - i) for i, b in enumerate(chunk)]
        words.append(reduce(lambda x, y: x.bitwiseOR(y), terms))
    ones = reduce(lambda x, y: x + y, [F.bit_count(wd) for wd in words]).cast("int")
    fields = [
        F.lit(True).alias("binary"),
        ones.cast("bigint").alias("sq"),
        ones.alias("ones"),
        F.lit(None).cast("string").alias("digits"),
    ]
    for a in range(PLANES):
        for w in range(n_words(dim)):
            fields.append((words[w] if a == 0 else F.lit(0).cast("bigint")).alias(f"p{a}_{w}"))
    return F.struct(*fields)


def _sum(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, cols)


def _fld(v: str, a: int, w: int) -> Column:
    return F.col(f"{v}.p{a}_{w}")


def _hamming(q: str, s: str, nw: int) -> Column:
    return _sum([F.bit_count(_fld(q, 0, w).bitwiseXOR(_fld(s, 0, w))) for w in range(nw)]).cast("bigint")


def _one_binary(q: str, s: str, binary_side: str, other: str, nw: int, planes=range(PLANES)) -> Column:
    # dot product of a 0/1 vector with a digit vector: its plane against each of the other's planes
    dot = _sum(
        [
            _sum([F.bit_count(_fld(binary_side, 0, w).bitwiseAND(_fld(other, a, w))) for w in range(nw)]).cast("bigint")
            * (1 << a)
            for a in planes
        ]
    )
    return F.col(f"{q}.sq") + F.col(f"{s}.sq") - 2 * dot


def _all_planes(q: str, s: str, nw: int) -> Column:
    dot = _sum(
        [
            _sum([F.bit_count(_fld(q, a, w).bitwiseAND(_fld(s, b, w))) for w in range(nw)]).cast("bigint")
            * (1 << (a + b))
            for a in range(PLANES)
            for b in range(PLANES)
        ]
    )
    return F.col(f"{q}.sq") + F.col(f"{s}.sq") - 2 * dot


def squared_distance(q: str, s: str, dim: int) -> Column:
    """Squared Euclidean distance between two packed vectors (struct columns `q`, `s`).

    One expression for any pair: Hamming distance when both are 0/1, one
    vector's single plane against the other's four when one is, all plane pairs
    otherwise.  The pair loop uses `squared_distance_cases` instead, which keeps
    the common case small.
    """
    nw = n_words(dim)
    qb, sb = F.col(f"{q}.binary"), F.col(f"{s}.binary")
    return (
        F.when(qb & sb, _hamming(q, s, nw))
        .when(qb, _one_binary(q, s, q, s, nw))
        .when(sb, _one_binary(q, s, s, q, nw))
        .otherwise(_all_planes(q, s, nw))
    )


class BlockDistance:
    """A squared distance that can be measured for whole blocks of vectors as a matrix product.

    `stored(vector)` is the packed vector as an array column and `result` the type of a
    distance.  `functions()` gives four functions for tasks: `matrix` turns such an Arrow array
    into a numpy array with one row for each vector, `measure` gives all distances between two of
    these and `exact` those of single pairs.  `measure` yields parts: rows of the first array, rows
    of the second and, for each of the first, its distances to the second as whole numbers.  `shadows` splits an array of queries: it gives the
    rows of each group and a function that turns vectors into the rows of a matrix.  The product
    of two such matrices' `product_sides` tells how far vectors are apart at least.
    """

    result: T.DataType

    def stored(self, vector: str) -> Column:
        raise NotImplementedError

    def functions(self):
        raise NotImplementedError


class CaseDistance(BlockDistance):
    """A distance split by a property of the sample row, one expression per case.

    Each case is `(sample predicate, expression)`; the predicate is a function
    returning the filter column, so a case can be declared before a session
    exists.  The predicate reads a plain
    column of the sample side (computed before packing), so each case's filter
    reaches the scan and every row is packed once; the pair loop runs one join
    per case and each join evaluates only its own, smaller expression.  Calling
    the object gives the single combined expression.
    """

    result = T.LongType()

    def __init__(self, cases, combined, dim: int):
        self.cases = cases
        self._combined = combined
        self.dim = dim

    def __call__(self, q: str, s: str) -> Column:
        return self._combined(q, s)

    def stored(self, vector: str) -> Column:
        return stored_words(vector, self.dim)

    def functions(self):
        return _digit_functions(self.dim)


class DenseDistance(BlockDistance):
    """Squared distance of unrolled double vectors."""

    result = T.DoubleType()

    def __init__(self, dim: int, prefix: str = "e"):
        self.dim = dim
        self.prefix = prefix

    def __call__(self, q: str, s: str) -> Column:
        return dense_squared_distance(q, s, self.dim, self.prefix)

    def stored(self, vector: str) -> Column:
        return F.array(*[F.col(f"{vector}.{self.prefix}{i}") for i in range(self.dim)])

    def functions(self):
        return _dense_functions(self.dim)


#: Numbers that stand for a long digit vector where a lower bound of its distances is enough.
AXES = 48


def product_sides():
    """Two functions that turn matrices into the sides of a product: squared distances between their rows.

    The rows' own squares count a little less than once, so that rounding never makes a distance too
    large.  With `less` of 1 they count in full.
    """

    def side(rows, less, first):
        import numpy as np

        less = less or (0.999 if rows.dtype == np.float32 else 1 - 1e-12)
        own, one = np.einsum("ij,ij->i", rows, rows)[:, None], np.full((len(rows), 1), less, rows.dtype)
        return np.hstack([-2 * rows, own, one] if first else [rows, one, own])

    return lambda rows, less=None: side(rows, less, True), lambda rows, less=None: side(rows, less, False).T


def _digit_functions(dim: int):
    width, planes, word_bits, axes = n_words(dim), PLANES, WORD_BITS, AXES
    bits = dim.bit_length()
    in_one = max(1, 51 // bits)  # double precision is exact up to 2^53, and sums pass twice the distance on their way
    left, right = product_sides()

    def matrix(words):
        import numpy as np

        sizes, values = np.diff(words.offsets.to_numpy()), words.flatten().to_numpy().astype(">i8")
        starts = np.cumsum(sizes) - sizes
        out = np.empty(len(words), [("digits", np.float32, (dim,)), ("words", np.uint64, (width,)), ("binary", bool)])

        def plane(rows, a):
            chosen = values[starts[rows][:, None] + a * width + np.arange(width)]
            bits = np.unpackbits(chosen.view(np.uint8), axis=1)
            last = dim - (width - 1) * word_bits  # the last word holds its digits in its lowest bits
            return chosen, np.concatenate([bits[:, :(width - 1) * word_bits], bits[:, -last:]], axis=1)

        out["words"], digits = plane(np.arange(len(words)), 0)
        more = np.flatnonzero(sizes > width)  # vectors with digits above 1
        for a in range(1, planes) if len(more) else ():
            digits[more] += plane(more, a)[1] << a
        out["digits"], out["binary"] = digits, sizes == width
        return out

    def together(digits, rows):
        """Several of these 0/1 vectors in each row: a number has `bits` bits for each of them."""
        import numpy as np

        size = -(-len(rows) // in_one)
        out = np.zeros((size, dim + 2))
        for at in range(0, size, 128):  # what is at work at once stays in the processor's cache
            part = out[at:at + 128]
            for first in range((in_one - 1) * size, -1, -size):
                some = digits[rows[first + at:first + min(at + 128, size)]]
                part *= 1 << bits
                part[:len(some), :dim] += some
                part[:len(some), dim] += some.sum(axis=1)
                part[:len(some), dim + 1] += 1
        return out

    def measure(q, s):
        import numpy as np

        (plain, other), (near, far) = ((np.flatnonzero(v["binary"]), np.flatnonzero(~v["binary"])) for v in (q, s))
        if len(plain) and len(near):
            asked = q["digits"][plain].astype(np.float64)
            sums = np.hstack([-2 * asked, np.ones((len(asked), 1)), asked.sum(axis=1)[:, None]]) @ together(s["digits"], near).T
            places = np.arange(in_one)[:, None] * bits
            yield plain, near, ((row.astype(np.int64) >> places & (1 << bits) - 1).ravel()[:len(near)] for row in sums)
        for rows, others in ((plain, far), (other, np.arange(len(s)))):
            if len(rows) and len(others):
                # Sums stay far below 2^24, so single precision is exact.
                yield rows, others, (left(q["digits"][rows], 1) @ right(s["digits"][others], 1)).astype(np.int64)

    def shadows(q):
        """0/1 vectors are nowhere closer than their places on the axes along which the queries differ most.

        That says little about queries with other digits, which are far from everything.
        """
        import numpy as np

        plain = q["binary"] if dim > 2 * axes else np.zeros(len(q), bool)
        groups = [(np.flatnonzero(~plain), lambda v: v["digits"])]
        if plain.any():
            middle = q["digits"][plain].mean(axis=0)
            spread = q["digits"][plain] - middle
            main = np.linalg.eigh(spread.T @ spread)[1][:, -axes:]

            def places(v):
                v = v["digits"] - middle
                on = v @ main
                off = np.einsum("ij,ij->i", v, v) - np.einsum("ij,ij->i", on, on)
                return np.hstack([on, np.sqrt(np.maximum(off, 0))[:, None]])

            groups.append((np.flatnonzero(plain), places))
        return groups

    def exact(q, s, i, j):
        import numpy as np

        d2, ones = np.empty(len(i), np.int64), np.ones(width, np.float32)
        a, b = np.ascontiguousarray(q["words"]), np.ascontiguousarray(s["words"])
        for at in range(0, len(i), 4096):  # what is at work at once stays in the processor's cache
            n = slice(at, at + 4096)
            d2[n] = np.bitwise_count(a.take(i[n], axis=0) ^ b.take(j[n], axis=0)) @ ones
        other = np.flatnonzero(~(q["binary"][i] & s["binary"][j]))
        for at in range(0, len(other), 4096):
            n = other[at:at + 4096]
            d = q["digits"][i[n]] - s["digits"][j[n]]
            d2[n] = np.einsum("ij,ij->i", d, d)
        return d2

    return matrix, measure, shadows, exact


def _dense_functions(dim: int):
    left, right = product_sides()

    def matrix(values):
        return values.flatten().to_numpy().reshape(-1, dim)

    def measure(q, s):
        import numpy as np

        yield np.arange(len(q)), np.arange(len(s)), np.rint(left(q, 1) @ right(s, 1)).astype(np.int64)

    def shadows(q):
        import numpy as np

        return [(np.arange(len(q)), lambda v: v)]

    def exact(q, s, i, j):
        total = 0.0
        for n in range(dim):  # in element order, as the scalar expression adds them
            d = q[i, n] - s[j, n]
            total = total + d * d
        return total

    return matrix, measure, shadows, exact


# Sample-side column telling whether a vector has only 0/1 digits.
BINARY_FLAG = "_sbin"


def binary_flag(digits: Column | str) -> Column:
    """True when a digit string holds only 0 and 1 (a plain JVM expression)."""
    c = F.col(digits) if isinstance(digits, str) else digits
    return ~c.rlike("[2-9]")


def squared_distance_cases(dim: int) -> CaseDistance:
    """Squared distance for the pair loop, split on the sample: 0/1 samples
    (Hamming, or their plane against a query's four) and, separately, the rare
    samples with digits above 1."""
    nw = n_words(dim)

    def binary_sample(q: str, s: str) -> Column:
        return F.when(F.col(f"{q}.binary"), _hamming(q, s, nw)).otherwise(_one_binary(q, s, s, q, nw))

    def digit_sample(q: str, s: str) -> Column:
        return F.when(F.col(f"{q}.binary"), _one_binary(q, s, q, s, nw)).otherwise(_all_planes(q, s, nw))

    cases = [
        (lambda: F.col(BINARY_FLAG), binary_sample),
        (lambda: ~F.col(BINARY_FLAG), digit_sample),
    ]
    return CaseDistance(cases, lambda q, s: squared_distance(q, s, dim), dim)


def dense_columns(array_col: Column | str, dim: int, prefix: str = "e") -> list[Column]:
    """Unroll a numeric array into `dim` double columns, so a distance over them is scalar code."""
    arr = F.col(array_col) if isinstance(array_col, str) else array_col
    return [arr.getItem(i).cast("double").alias(f"{prefix}{i}") for i in range(dim)]


def dense_squared_distance(q: str, s: str, dim: int, prefix: str = "e") -> Column:
    """Sum of squared differences of two unrolled double vectors, summed in element order."""
    terms = []
    for i in range(dim):
        d = F.col(f"{q}.{prefix}{i}") - F.col(f"{s}.{prefix}{i}")
        terms.append(d * d)
    return _sum(terms)


def similarity_from_squared(d2: Column) -> Column:
    """similarity = 1 / (1 + sqrt(d2))."""
    return F.lit(1.0) / (F.lit(1.0) + F.sqrt(d2.cast("double")))
