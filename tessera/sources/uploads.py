"""Parsing uploaded text files that arrive as one table row per line.

Each row of the upload table holds (file_name, line_no, line, uploaded_at).
A line first loses one trailing carriage return, and line 1 a leading
byte-order mark. Line 1 is the file's header; a later line equal to it, or an
empty line, is skipped. Other lines are parsed by the format of the file's
folder and are either good (typed output rows) or bad (quarantined as
stored). Parsing runs in the JVM: ``from_csv`` splits quoted fields and flags
a wrong field count through its corrupt-record column, and regular
expressions check that numeric fields hold numbers before they are cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOM = "﻿"
INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Header lookups up to this many bytes are broadcast to the line join.
HEADER_BROADCAST_BYTES = 64 * 1024 * 1024

# Passenger CSV fields in file order (train files carry Survived second).
PASSENGER_TRAIN_FIELDS = ["PassengerId", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp",
                          "Parch", "Ticket", "Fare", "Cabin", "Embarked"]
PASSENGER_SCORE_FIELDS = [f for f in PASSENGER_TRAIN_FIELDS if f != "Survived"]
PASSENGER_TYPES = {"PassengerId": ("passenger_id", "bigint"), "Survived": ("survived", "int"),
                   "Pclass": ("pclass", "int"), "Name": ("name", "string"),
                   "Sex": ("sex", "string"), "Age": ("age", "double"),
                   "SibSp": ("sibsp", "int"), "Parch": ("parch", "int"),
                   "Ticket": ("ticket", "string"), "Fare": ("fare", "double"),
                   "Cabin": ("cabin", "string"), "Embarked": ("embarked", "string")}
PASSENGER_REQUIRED_INTS = {"PassengerId", "Survived", "Pclass", "SibSp", "Parch"}
PASSENGER_OPTIONAL_DECIMALS = {"Age", "Fare"}

# Page TSV columns in file order (lower-cased header names) and their types.
PAGE_COLUMNS = [
    ("url", "string"), ("urlid", "bigint"), ("boilerplate", "string"),
    ("alchemy_category", "string"), ("alchemy_category_score", "string"),
    ("avglinksize", "double"), ("commonlinkratio_1", "double"), ("commonlinkratio_2", "double"),
    ("commonlinkratio_3", "double"), ("commonlinkratio_4", "double"),
    ("compression_ratio", "double"), ("embed_ratio", "double"), ("framebased", "int"),
    ("frametagratio", "double"), ("hasdomainlink", "int"), ("html_ratio", "double"),
    ("image_ratio", "double"), ("is_news", "string"), ("lengthylinkdomain", "int"),
    ("linkwordscore", "int"), ("news_front_page", "string"),
    ("non_markup_alphanum_characters", "bigint"), ("numberoflinks", "int"),
    ("numwords_in_url", "int"), ("parametrizedlinkratio", "double"),
    ("spelling_errors_ratio", "double"), ("label", "int")]

# Page columns that must be written as integers; the other numbers may be decimals.
PAGE_INTEGERS = {"urlid", "label"}

DIGIT_PIXELS = 784

FOLDERS = ("passengers_train", "passengers_score", "pages_train", "digits_train", "digits_score")


def folder_of(file_name: Column) -> Column:
    """The path part between 'incoming/' and the next '/'."""
    return F.regexp_extract(file_name, r"incoming/([^/]+)/", 1)


def cleaned_line(line: Column, line_no: Column) -> Column:
    """Drop one trailing carriage return, and a leading byte-order mark on line 1."""
    no_cr = F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")) \
        .otherwise(line)
    return F.when((line_no == 1) & no_cr.startswith(BOM), F.expr(
        "substring(" + "CASE WHEN endswith(line, '\\r') THEN substring(line, 1, length(line) - 1)"
        " ELSE line END, 2)")).otherwise(no_cr)


def _once(value: Column) -> Column:
    """``value`` computed once per row.

    The optimiser copies the expression of a plain column into every later use
    of it; the output of a generator is computed once and then only read.
    """
    return F.explode(F.array(value))


def _csv(clean: Column, n_fields: int, sep: str) -> Column:
    schema = ", ".join(f"`f{i}` string" for i in range(n_fields)) + ", `_bad` string"
    opts = {"sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": "_bad", "nullValue": "", "emptyValue": ""}
    return F.from_csv(clean, schema, opts)


def _integers(clean: Column) -> Column:
    """The comma-separated fields of a line as integers, null where one is not."""
    return F.transform(F.split(clean, ",", -1), lambda p: F.when(p.rlike(INTEGER), p.try_cast("int")))


def _matches(field: Column, pattern: str) -> Column:
    return field.isNotNull() & field.rlike(pattern)


def passenger_fields(parsed: Column, train: bool) -> tuple[Column, Column]:
    """(struct of typed passenger columns, good flag) for the fields of one CSV line."""
    names = PASSENGER_TRAIN_FIELDS if train else PASSENGER_SCORE_FIELDS
    good = parsed["_bad"].isNull()
    typed = {}
    for i, name in enumerate(names):
        raw = parsed[f"f{i}"]
        out, kind = PASSENGER_TYPES[name]
        if name in PASSENGER_REQUIRED_INTS:
            good = good & _matches(raw, INTEGER) & raw.try_cast(kind).isNotNull()
        elif name in PASSENGER_OPTIONAL_DECIMALS:
            good = good & (raw.isNull() | _matches(raw, DECIMAL))
        typed[out] = raw.try_cast(kind) if kind != "string" else raw
    if not train:
        typed["survived"] = F.lit(None).cast("int")
    order = [PASSENGER_TYPES[n][0] for n in PASSENGER_TRAIN_FIELDS]
    return F.struct(*[typed[c].alias(c) for c in order]), F.coalesce(good, F.lit(False))


def page_fields(parsed: Column) -> tuple[Column, Column]:
    """(struct of typed page columns, good flag) for the fields of one TSV line.

    Only the id and the label must be written as integers. A count may also be
    written as a decimal number such as 12.0; a fraction is cut off.
    """
    good = parsed["_bad"].isNull()
    typed = []
    for i, (name, kind) in enumerate(PAGE_COLUMNS):
        raw = parsed[f"f{i}"]
        if kind == "string":
            typed.append(raw.alias(name))
            continue
        value = raw.try_cast(kind)
        if kind != "double" and name not in PAGE_INTEGERS:
            value = F.coalesce(value, raw.try_cast("double").try_cast(kind))
        good = good & _matches(raw, INTEGER if name in PAGE_INTEGERS else DECIMAL) & value.isNotNull()
        typed.append(value.alias(name))
    return F.struct(*typed), F.coalesce(good, F.lit(False))


def digit_fields(values: Column, train: bool) -> tuple[Column, Column]:
    """(struct of label and pixels, good flag) for the integers of one digit CSV line."""
    pixels = F.slice(values, 2, DIGIT_PIXELS) if train else values
    label = F.get(values, F.lit(0)) if train else F.lit(None).cast("int")
    good = ((F.size(values) == DIGIT_PIXELS + (1 if train else 0))
            & F.forall(pixels, lambda v: v.isNotNull() & (v >= 0) & (v <= 255)))
    if train:
        good = good & label.isNotNull() & (label >= 0) & (label <= 9)
    return (F.struct(label.alias("label"), pixels.alias("pixels")),
            F.coalesce(good, F.lit(False)))


def classify(uploads: DataFrame) -> DataFrame:
    """One row per uploaded line with its folder, kind and parsed fields.

    kind is 'header', 'blank', 'good' or 'bad'. Each file's header (its line
    1) is joined to its lines; the header table has one row per file and is
    broadcast when its total size is small, otherwise it is a shuffle join
    that adaptive execution splits when one file holds most lines. A line is
    split into fields once, by the format of its folder only.
    """
    base = uploads.select("file_name", "line_no", "line", "uploaded_at",
                          folder_of(F.col("file_name")).alias("folder"),
                          cleaned_line(F.col("line"), F.col("line_no")).alias("clean"))
    headers = base.filter(F.col("line_no") == 1).select("file_name",
                                                        F.col("clean").alias("header"))
    size = headers.agg(F.sum(F.length("header")).alias("b"), F.count(F.lit(1)).alias("n")).first()
    if (size["b"] or 0) + 64 * (size["n"] or 0) <= HEADER_BROADCAST_BYTES:
        headers = F.broadcast(headers)
    folder, clean = F.col("folder"), F.col("clean")
    lines = (base.join(headers, "file_name", "left")
             .withColumn("f_train", _once(F.when(folder == "passengers_train",
                                                 _csv(clean, len(PASSENGER_TRAIN_FIELDS), ","))))
             .withColumn("f_score", _once(F.when(folder == "passengers_score",
                                                 _csv(clean, len(PASSENGER_SCORE_FIELDS), ","))))
             .withColumn("f_page", _once(F.when(folder == "pages_train",
                                                _csv(clean, len(PAGE_COLUMNS), "\t"))))
             .withColumn("f_digit", _once(F.when(folder.startswith("digits_"), _integers(clean)))))
    p_train, p_train_ok = passenger_fields(F.col("f_train"), True)
    p_score, p_score_ok = passenger_fields(F.col("f_score"), False)
    page, page_ok = page_fields(F.col("f_page"))
    d_train, d_train_ok = digit_fields(F.col("f_digit"), True)
    d_score, d_score_ok = digit_fields(F.col("f_digit"), False)
    is_header = (F.col("line_no") == 1) | (clean == F.col("header"))
    good = (F.when(folder == "passengers_train", p_train_ok)
            .when(folder == "passengers_score", p_score_ok)
            .when(folder == "pages_train", page_ok)
            .when(folder == "digits_train", d_train_ok)
            .when(folder == "digits_score", d_score_ok)
            .otherwise(F.lit(False)))
    kind = (F.when(is_header, F.lit("header")).when(clean == "", F.lit("blank"))
            .when(good, F.lit("good")).otherwise(F.lit("bad")))
    return lines.select("file_name", "line_no", "line", "uploaded_at", "folder",
                        kind.alias("kind"),
                        F.when(folder == "passengers_train", p_train)
                        .when(folder == "passengers_score", p_score).alias("passenger"),
                        F.when(folder == "pages_train", page).alias("page"),
                        F.when(folder == "digits_train", d_train)
                        .when(folder == "digits_score", d_score).alias("digit"))


def good_passengers(classified: DataFrame) -> DataFrame:
    return (classified.filter((F.col("kind") == "good") & F.col("folder").startswith("passengers_"))
            .select("file_name", "line_no", "passenger.*"))


def good_pages(classified: DataFrame) -> DataFrame:
    return (classified.filter((F.col("kind") == "good") & (F.col("folder") == "pages_train"))
            .select("file_name", "line_no", "page.*"))


def good_digits(classified: DataFrame) -> DataFrame:
    return (classified.filter((F.col("kind") == "good") & F.col("folder").startswith("digits_"))
            .select("file_name", "line_no", "digit.label", "digit.pixels"))


def bad_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("kind") == "bad").select("file_name", "line_no", "folder",
                                                            "line")


def file_report(classified: DataFrame) -> DataFrame:
    """Per file: folder, upload time and line counts by kind."""
    def n(kind: str) -> Column:
        return F.count(F.when(F.col("kind") == kind, 1)).alias(f"{kind}_lines")
    return classified.groupBy("file_name", "folder").agg(
        F.max("uploaded_at").alias("uploaded_at"),
        F.count(F.lit(1)).alias("lines"), n("header"), n("blank"), n("good"), n("bad"))
