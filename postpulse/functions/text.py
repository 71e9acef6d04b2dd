"""Column expressions that clean and split post text.

Everything here maps Columns to Columns with built-in Spark SQL functions, so
the work stays inside the JVM and Catalyst can fuse it into the scan's stage.
Two cleaners exist because archive exports and classifier training are
cleaned differently. Each also has a ``literal`` form that reproduces the
quirks of an older cleaner, so data cleaned that way can be rebuilt exactly;
the default form does what that cleaner was meant to do.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word token: a maximal run of ASCII letters, digits and underscore.
ASCII_WORD = "[A-Za-z0-9_]+"
# A lexicon token: a maximal run of letters of any script, digits, _, - and +.
LEXICON_WORD = "[\\p{L}\\p{Nd}_+\\-]+"
# A white-space-separated word that is a mention (starts with @) or a link
# (contains http or www.), with the white space before it left in place.
MENTION_OR_LINK = "(?<!\\S)(?:@|\\S*?(?:http|www\\.))\\S*"
# Characters the training cleaner deletes.
TRAINING_PUNCTUATION = ".,;"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _words(text: Column) -> Column:
    """Split at every single space; runs of spaces give empty words."""
    return F.split(text, " ", -1)


def _is_link(word: Column) -> Column:
    return word.contains("http") | word.contains("www.")


def _is_tag(word: Column) -> Column:
    return word.startswith("@") | word.startswith("#")


def mask_urls(text: Column | str, token: str = "URL") -> Column:
    """Replace each space-separated word holding ``http`` or ``www.``.

    With an empty ``token`` such words are removed instead.
    """
    replacement = F.lit(None).cast("string") if token == "" else F.lit(token)
    words = F.transform(_words(_col(text)), lambda w: F.when(_is_link(w), replacement).otherwise(w))
    return F.array_join(words, " ")


def strip_mentions_hashtags(text: Column | str, hashtags: str = "drop") -> Column:
    """Drop @-words; drop #-words too, or with ``hashtags="unwrap"`` keep their text."""
    if hashtags not in ("drop", "unwrap"):
        raise ValueError("hashtags must be 'drop' or 'unwrap'")

    def keep(w: Column) -> Column:
        tag = F.substring(w, 2, 1 << 30) if hashtags == "unwrap" else F.lit(None).cast("string")
        return F.when(w.startswith("@"), F.lit(None).cast("string")).when(w.startswith("#"), tag).otherwise(w)

    return F.array_join(F.transform(_words(_col(text)), keep), " ")


def strip_punctuation(text: Column | str) -> Column:
    """Delete every full stop, comma and semicolon, leaving nothing in their place."""
    return F.translate(_col(text), TRAINING_PUNCTUATION, "")


def expand_negation(text: Column | str) -> Column:
    """Turn every ``'t`` into `` not``: ``can't`` becomes ``can not``."""
    return F.replace(_col(text), F.lit("'t"), F.lit(" not"))


def clean_training_text(text: Column | str, literal: bool = False) -> Column:
    """The training cleaner, word by word over single-space splits.

    Default: a link becomes ``URL``; else an @- or #-word is dropped; else
    ``. , ;`` are deleted and ``'t`` is expanded. With ``literal=True`` the
    link test only applies to @- and #-words, as the older cleaner did, so
    ordinary links just lose their dots.
    """
    drop = F.lit(None).cast("string")
    url = F.lit("URL")

    def word(w: Column) -> Column:
        cleaned = expand_negation(strip_punctuation(w))
        if literal:
            return F.when(~_is_tag(w), cleaned).when(_is_link(w), url).otherwise(drop)
        return F.when(_is_link(w), url).when(_is_tag(w), drop).otherwise(cleaned)

    return F.array_join(F.transform(_words(_col(text)), word), " ")


def ascii_tokens(text: Column | str) -> Column:
    """Lower-case, then take maximal ASCII word runs; null text gives []."""
    return F.regexp_extract_all(F.lower(F.coalesce(_col(text), F.lit(""))), F.lit(ASCII_WORD), 0)


def ascii_runs(text: Column | str) -> Column:
    """Maximal ASCII word runs with their case preserved; null text gives []."""
    return F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(ASCII_WORD), 0)


def drop_words(tokens: Column, words: Sequence[str], keep: Iterable[str] = ()) -> Column:
    """Remove tokens equal (ignoring case) to one of ``words``; order and repeats stay."""
    keep_set = {k.lower() for k in keep}
    stop = sorted({w.lower() for w in words} - keep_set)
    if not stop:
        return tokens
    return F.filter(tokens, lambda t: ~F.lower(t).isin(stop))


def alpha_tokens(text: Column | str) -> Column:
    """The archive cleaner's English filter.

    Case-preserving ASCII runs; drop exact ``RT`` and any run with a digit or
    underscore; lower-case the rest.
    """
    runs = F.filter(ascii_runs(text), lambda t: (t != F.lit("RT")) & ~t.rlike("[0-9_]"))
    return F.transform(runs, F.lower)


def clean_export_tokens(text: Column | str, stopwords: Sequence[str]) -> Column:
    """Archive cleaner tokens: drop mention and link words, then the English filter and stop words."""
    without_links = F.regexp_replace(_col(text), MENTION_OR_LINK, "")
    return drop_words(alpha_tokens(without_links), stopwords)


def clean_export_text(text: Column | str, stopwords: Sequence[str], literal: bool = False) -> Column:
    """The archive cleaner, joined back to one string.

    Default: mentions and links are removed before splitting, hashtags keep
    their words, and the tokens are joined by single spaces. With
    ``literal=True`` it splits first, as the older export did, so handle
    and link words survive and non-empty output ends in a space.
    """
    if not literal:
        return F.array_join(clean_export_tokens(text, stopwords), " ")
    runs = F.filter(ascii_runs(text), lambda t: (t != F.lit("RT")) & t.rlike("^[A-Za-z]+$"))
    kept = drop_words(F.transform(runs, F.lower), stopwords)
    return F.concat(F.array_join(kept, " "), F.when(F.size(kept) > 0, F.lit(" ")).otherwise(F.lit("")))


def ngrams(tokens: Column, n: int) -> Column:
    """Space-joined runs of ``n`` consecutive tokens; fewer than ``n`` tokens give []."""
    if n < 1:
        raise ValueError("n must be at least 1")
    if n == 1:
        return tokens
    starts = F.sequence(F.lit(1), F.size(tokens) - (n - 1))
    grams = F.transform(starts, lambda i: F.array_join(F.slice(tokens, i, n), " "))
    return F.when(F.size(tokens) >= n, grams).otherwise(F.array().cast("array<string>"))


def replace_substrings(text: Column | str, rules: Sequence[tuple[str, str]]) -> Column:
    """Apply literal ``(find, replace_with)`` rules one after another, in order."""
    out = _col(text)
    for find, replace_with in rules:
        if find:
            out = F.replace(out, F.lit(find), F.lit(replace_with))
    return out


def lexicon_tokens(text: Column | str) -> Column:
    """Tokens for word-list matching: lower-case runs of letters, digits, _, - and +."""
    return F.regexp_extract_all(F.lower(F.coalesce(_col(text), F.lit(""))), F.lit(LEXICON_WORD), 0)


def mentioned_handles(text: Column | str) -> Column:
    """Distinct lower-case account names after an ``@`` that no letter, digit or underscore precedes."""
    names = F.regexp_extract_all(_col(text), F.lit("(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"), 1)
    return F.array_distinct(F.transform(names, F.lower))


def white_space_words(text: Column | str) -> Column:
    """Maximal runs of non-white-space characters; null text gives []."""
    return F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit("\\S+"), 0)


def count_in(words: Column, symbols: Sequence[str]) -> Column:
    """How many elements of ``words`` equal one of ``symbols`` (exact, repeats counted)."""
    if not symbols:
        return F.lit(0)
    pool = sorted(set(symbols))
    return F.size(F.filter(words, lambda w: w.isin(pool))).cast("int")
