"""Jobs: each catalogue query run over a folder of Parquet tables.

Every function here takes a session and a catalogue folder (holding
``song_info.parquet``, ``artist_terms.parquet`` and, for the file readers,
``song_lines.parquet`` and ``term_lines.parquet``) and returns the query's
result as a lazy DataFrame. Queries that must also leave a result folder
behind take an optional ``out_dir`` and ``mode``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonearm.ml import clusters, genre_words, hotness
from tonearm.plans import (
    approx, artists, catalogue, distributions, features, genres, intake, quality, report,
    titles, tracks,
)
from tonearm.plans.upsert import CatalogueStore, latest_per_track
from tonearm.session import fresh_work_dir
from tonearm.sinks.results import write_result
from tonearm.sinks.tables import write_table
from tonearm.sources import delimited, typed
from tonearm.sources.tables import (
    read_song_lines, read_song_rows, read_table, read_term_lines, read_term_rows,
)
from tonearm.sources.typed import typed_songs


def songs_of(spark: SparkSession, folder: str) -> DataFrame:
    """Typed song rows of a catalogue folder."""
    return typed_songs(read_song_rows(spark, folder))


def terms_of(spark: SparkSession, folder: str) -> DataFrame:
    """Raw tag rows of a catalogue folder."""
    return read_term_rows(spark, folder)


def _finish(query: str, result: DataFrame, out_dir: str | None, mode: str) -> DataFrame:
    """Write the result's folder of text lines under ``out_dir``, or a fresh
    shared folder, and return what was written: one count, or the top few rows,
    computed once."""
    spark = result.sparkSession
    found = spark.createDataFrame(result.toArrow(), result.schema)
    write_result(query, found, out_dir or fresh_work_dir(spark, query), mode)
    return found


# ---- the thirteen catalogue results ----------------------------------------

def distinct_songs(spark, folder, out_dir=None, mode="errorifexists"):
    """Count the distinct songs (track ids)."""
    return _finish("distinct_songs", catalogue.distinct_songs(songs_of(spark, folder)),
                   out_dir, mode)


def distinct_artists(spark, folder, out_dir=None, mode="errorifexists"):
    """Count the distinct artist ids."""
    return _finish("distinct_artists", catalogue.distinct_artists(songs_of(spark, folder)),
                   out_dir, mode)


def distinct_albums(spark, folder, out_dir=None, mode="errorifexists"):
    """Count the distinct (artist id, album) pairs."""
    return _finish("distinct_albums", catalogue.distinct_albums(songs_of(spark, folder)),
                   out_dir, mode)


def loudest_songs(spark, folder, out_dir=None, mode="errorifexists"):
    """Five loudest (track, loudness) pairs."""
    return _finish("loudest_songs", catalogue.loudest_songs(songs_of(spark, folder)),
                   out_dir, mode)


def longest_songs(spark, folder, out_dir=None, mode="errorifexists"):
    """Five longest (track, duration) pairs."""
    return _finish("longest_songs", catalogue.longest_songs(songs_of(spark, folder)),
                   out_dir, mode)


def fastest_songs(spark, folder, out_dir=None, mode="errorifexists"):
    """Five fastest (track, tempo) pairs."""
    return _finish("fastest_songs", catalogue.fastest_songs(songs_of(spark, folder)),
                   out_dir, mode)


def familiar_artists(spark, folder, out_dir=None, mode="errorifexists"):
    """Five most familiar (artist, familiarity) pairs."""
    return _finish("familiar_artists", catalogue.familiar_artists(songs_of(spark, folder)),
                   out_dir, mode)


def hottest_songs(spark, folder, out_dir=None, mode="errorifexists"):
    """Five hottest (track, song hotness) pairs."""
    return _finish("hottest_songs", catalogue.hottest_songs(songs_of(spark, folder)),
                   out_dir, mode)


def hottest_artists(spark, folder, out_dir=None, mode="errorifexists"):
    """Five hottest (artist, artist hotness) pairs."""
    return _finish("hottest_artists", catalogue.hottest_artists(songs_of(spark, folder)),
                   out_dir, mode)


def popular_keys(spark, folder, out_dir=None, mode="errorifexists"):
    """Five keys with the most rows of confidence above 0.7."""
    return _finish("popular_keys", catalogue.popular_keys(songs_of(spark, folder)),
                   out_dir, mode)


def prolific_artists(spark, folder, out_dir=None, mode="errorifexists"):
    """Five artists with the most distinct tracks."""
    return _finish("prolific_artists", catalogue.prolific_artists(songs_of(spark, folder)),
                   out_dir, mode)


def hottest_genres(spark, folder, out_dir=None, mode="errorifexists"):
    """Five terms with the highest mean artist hotness over joined rows."""
    result = catalogue.hottest_genres(songs_of(spark, folder), terms_of(spark, folder))
    return _finish("hottest_genres", result, out_dir, mode)


def common_title_words(spark, folder, out_dir=None, mode="errorifexists"):
    """Five most frequent title words outside the stop list."""
    return _finish("common_title_words",
                   catalogue.common_title_words(songs_of(spark, folder)), out_dir, mode)


# ---- whole-table building blocks of the thirteen ---------------------------

def key_counts(spark, folder):
    """Confident rows per key text."""
    return catalogue.key_counts(songs_of(spark, folder))


def title_word_counts(spark, folder):
    """Every title word outside the stop list with its occurrences."""
    return catalogue.title_word_counts(songs_of(spark, folder))


def genre_mean_hotness(spark, folder):
    """Joined row count and mean artist hotness for every term."""
    return catalogue.genre_mean_hotness(songs_of(spark, folder), terms_of(spark, folder))


def distinct_artist_hotness(spark, folder):
    """The distinct valid (artist, hotness) pairs."""
    return catalogue.artist_hotness_pairs(songs_of(spark, folder))


def artist_track_counts(spark, folder):
    """Distinct tracks for every artist."""
    return catalogue.artist_track_counts(songs_of(spark, folder))


# ---- artists and albums ----------------------------------------------------

def artist_profile(spark, folder):
    """One profile row per artist of the song rows."""
    return artists.artist_profile(songs_of(spark, folder), terms_of(spark, folder))


def artist_album_counts(spark, folder):
    """Distinct albums per artist."""
    return artists.artist_album_counts(songs_of(spark, folder))


def album_summary(spark, folder):
    """Per (artist, album): distinct tracks and top song hotness."""
    return artists.album_summary(songs_of(spark, folder))


def top_songs_per_artist(spark, folder):
    """Each artist's three hottest tracks."""
    return artists.top_songs_per_artist(songs_of(spark, folder))


def prolific_artists_with_ties(spark, folder):
    """Most prolific artists, keeping ties at fifth place."""
    return artists.prolific_artists_with_ties(songs_of(spark, folder))


def artist_hotness_spread(spark, folder):
    """Per artist: number and range of hotness values."""
    return artists.artist_hotness_spread(songs_of(spark, folder))


def unmatched_artists(spark, folder):
    """Artist ids found only in the song rows or only in the tag rows."""
    return artists.unmatched_artists(read_song_rows(spark, folder), terms_of(spark, folder))


# ---- genres ----------------------------------------------------------------

def genre_artist_counts(spark, folder):
    """Distinct artists per term."""
    return genres.genre_artist_counts(terms_of(spark, folder))


def genre_track_counts(spark, folder):
    """Distinct tracks of the artists holding each term."""
    return genres.genre_track_counts(songs_of(spark, folder), terms_of(spark, folder))


def hottest_songs_per_genre(spark, folder):
    """Each term's five hottest tracks."""
    return genres.hottest_songs_per_genre(songs_of(spark, folder), terms_of(spark, folder))


def title_words_per_genre(spark, folder):
    """Each term's three most frequent title words."""
    return genres.title_words_per_genre(songs_of(spark, folder), terms_of(spark, folder))


def term_variant_report(spark, folder):
    """Tags spelled several ways."""
    return genres.term_variant_report(terms_of(spark, folder))


def term_cooccurrence(spark, folder):
    """Pairs of terms held by the same artists."""
    return genres.term_cooccurrence(terms_of(spark, folder))


def artist_term_lists(spark, folder):
    """Each artist's sorted term list."""
    return genres.artist_term_lists(terms_of(spark, folder))


# ---- titles ----------------------------------------------------------------

def normalized_titles(spark, folder):
    """Each delivered line's normalized title."""
    return titles.normalized_titles(read_song_rows(spark, folder))


def title_tokens(spark, folder):
    """One row per title word occurrence with its position."""
    return titles.title_token_rows(read_song_rows(spark, folder))


def title_words_by_decade(spark, folder):
    """Five most frequent title words per release decade."""
    return titles.title_words_by_decade(songs_of(spark, folder))


# ---- distributions ---------------------------------------------------------

def yearly_song_counts(spark, folder):
    """Distinct tracks per known year."""
    return distributions.yearly_song_counts(songs_of(spark, folder))


def tempo_histogram(spark, folder):
    """Tracks per 10-BPM tempo bucket."""
    return distributions.tempo_histogram(songs_of(spark, folder))


def duration_histogram(spark, folder):
    """Tracks per whole minute of duration."""
    return distributions.duration_histogram(songs_of(spark, folder))


def loudness_by_key(spark, folder):
    """Mean loudness per key."""
    return distributions.loudness_by_key(songs_of(spark, folder))


def mode_key_counts(spark, folder):
    """Distinct tracks per key and mode."""
    return distributions.mode_key_counts(songs_of(spark, folder))


def duration_quantiles_by_key(spark, folder):
    """Approximate median and 90th percentile duration per key."""
    return distributions.duration_quantiles_by_key(songs_of(spark, folder))


# ---- data quality and deliveries -------------------------------------------

def song_quality_report(spark, folder):
    """Missing, empty and invalid cells per column."""
    return quality.song_quality_report(read_song_rows(spark, folder))


def conflicting_track_values(spark, folder):
    """Tracks whose rows disagree on a measure."""
    return quality.conflicting_track_values(read_song_rows(spark, folder))


def duplicate_row_report(spark, folder):
    """Rows, distinct rows and re-delivered tracks per delivered file."""
    return quality.duplicate_row_report(read_song_rows(spark, folder))


def delivery_load_stats(spark, folder):
    """Rows, tracks and event-time range per delivered file."""
    return quality.delivery_load_stats(read_song_rows(spark, folder))


def late_row_report(spark, folder):
    """Rows later than a one-day watermark per delivered file."""
    return quality.late_row_report(read_song_rows(spark, folder))


# ---- delivered files, typing and loading -----------------------------------

def read_song_files(spark, folder):
    """Song rows parsed from the staged lines of delivered song files."""
    return delimited.parse_song_lines(read_song_lines(spark, folder))


def read_term_files(spark, folder):
    """Tag rows parsed from the staged lines of delivered tag files.

    Fails when a file with data lines yields no usable (artist, term) row.
    """
    return delimited.check_term_files(delimited.parse_term_lines(read_term_lines(spark, folder)))


def song_file_intake(spark, folder, out_dir=None, mode="errorifexists"):
    """Write the good lines of delivered song files as typed rows, and the bad
    ones with a reason, under ``out_dir`` or a fresh shared folder; returns the
    number of lines of each fate per file."""
    out_dir = (out_dir or fresh_work_dir(spark, "intake")).rstrip("/")
    judged = intake.judged_lines(read_song_lines(spark, folder))
    write_table(intake.loaded_songs(judged), f"{out_dir}/songs", mode)
    write_table(intake.quarantined_lines(judged), f"{out_dir}/quarantine", mode)
    return intake.intake_counts(judged)


def duplicate_recordings(spark, folder):
    """Recordings filed under several track ids of an artist."""
    songs = typed.load_songs_typed(read_song_rows(spark, folder))
    return intake.duplicate_recordings(latest_per_track(songs))


def load_songs_typed(spark, folder, out_dir=None, mode="errorifexists"):
    """Write every song row typed, and the per-measure counts of invalid
    texts, under ``out_dir`` or a fresh shared folder; returns the typed table."""
    out_dir = (out_dir or fresh_work_dir(spark, "songs")).rstrip("/")
    raw = read_song_rows(spark, folder)
    path = write_table(typed.load_songs_typed(raw), f"{out_dir}/songs_typed", mode)
    write_table(typed.invalid_measure_counts(raw).coalesce(1),
                f"{out_dir}/invalid_measure_counts", mode)
    return spark.read.parquet(path)


def load_terms_clean(spark, folder, out_dir=None, mode="errorifexists"):
    """Write the usable tag rows typed, and a quarantine table of the others,
    under ``out_dir`` or a fresh shared folder; returns the usable ones."""
    out_dir = (out_dir or fresh_work_dir(spark, "terms")).rstrip("/")
    raw = terms_of(spark, folder)
    path = write_table(typed.clean_terms(raw), f"{out_dir}/terms_clean", mode)
    write_table(typed.quarantined_terms(raw), f"{out_dir}/terms_quarantine", mode)
    return spark.read.parquet(path)


def catalog_upsert(spark, folder, store_dir=None, per_merge=None):
    """Merge the song deliveries into a stored current catalogue, all pending
    ones in one pass unless ``per_merge`` limits their number.

    The store lives at ``store_dir`` (a fresh folder under the shared
    checkpoint root when not given); deliveries already merged there are
    skipped, so a rerun resumes where the last one stopped.
    """
    store = CatalogueStore(spark, store_dir or fresh_work_dir(spark, "catalogue"))
    return store.apply(typed.load_songs_typed(read_song_rows(spark, folder)), per_merge)


# ---- the whole run ---------------------------------------------------------

def catalog_report_run(spark, folder, out_dir=None, mode="errorifexists"):
    """Write all thirteen result folders and the summary table; return the
    summary. Writes under a fresh shared folder when ``out_dir`` is None."""
    out_dir = out_dir or fresh_work_dir(spark, "catalogue-report")
    return report.run_catalogue_report(read_song_rows(spark, folder), terms_of(spark, folder),
                                       out_dir, mode=mode)


def report_deliveries(spark, songs_dir, terms_dir, out_dir, mode="errorifexists"):
    """The whole run over two folders of delivered text files, plain or gzip."""
    return report.run_catalogue_report(
        delimited.read_song_files(spark, songs_dir), delimited.read_term_files(spark, terms_dir),
        out_dir, mode=mode)


def delivered_files_report(spark, folder, out_dir=None, mode="errorifexists"):
    """The whole run over the staged lines of delivered song and tag files."""
    out_dir = out_dir or fresh_work_dir(spark, "delivered-report")
    return report.run_catalogue_report(read_song_files(spark, folder), read_term_files(spark, folder),
                                       out_dir, mode=mode)


def result_text_export(spark, folder, out_dir=None, mode="errorifexists"):
    """Write all thirteen result folders under ``out_dir`` or a fresh shared
    folder; returns the text lines that they hold."""
    out_dir = out_dir or fresh_work_dir(spark, "catalogue-text")
    songs = songs_of(spark, folder).select(*report.RUN_COLUMNS).persist()
    results = report.catalogue_results(songs, terms_of(spark, folder))
    written = {name: _finish(name, result, out_dir, mode) for name, result in results.items()}
    songs.unpersist()
    return report.text_export(written)


# ---- estimates and graphs --------------------------------------------------

def approx_distinct_counts(spark, folder):
    """Estimated distinct songs, artists and albums."""
    return approx.approx_distinct_counts(songs_of(spark, folder))


def approx_common_title_words(spark, folder):
    """Estimated five most frequent title words, in bounded memory."""
    return approx.approx_common_title_words(songs_of(spark, folder))


def artist_album_components(spark, folder):
    """Groups of artists linked through shared album names."""
    return artists.artist_album_components(songs_of(spark, folder))


# ---- models ----------------------------------------------------------------

def kmeans_audio_clusters(spark, folder, k=8):
    """Each track's cluster by standardized tempo, loudness and duration."""
    _, assigned = clusters.cluster_tracks(songs_of(spark, folder), k)
    return assigned


def song_hotness_model(spark, folder, out_dir=None, mode="errorifexists"):
    """Train the song hotness model; save it and its held-out predictions
    under ``out_dir`` (a fresh shared folder when None) and return the
    one-row error report."""
    out_dir = (out_dir or fresh_work_dir(spark, "hotness-model")).rstrip("/")
    return hotness.train_hotness_model(songs_of(spark, folder), f"{out_dir}/model",
                                       f"{out_dir}/test_predictions", mode)


def genre_from_title_model(spark, folder):
    """Predicted genre terms of artists from their title words, learned from
    the songs and tags of artists with genre-typical titles."""
    return genre_words.genre_predictions(read_table(spark, folder, "tagged_songs"),
                                         read_table(spark, folder, "tagged_artist_terms"))


# ---- further catalogue reports ---------------------------------------------

def delivery_merge_report(spark, folder):
    """Per delivered file: new, replacing and stale track lines."""
    return quality.delivery_merge_report(read_song_rows(spark, folder))


def album_artist_counts(spark, folder):
    """Per album name: distinct artists and tracks (compilations stand out)."""
    return artists.album_artist_counts(songs_of(spark, folder))


def artist_name_variants(spark, folder):
    """Artist ids carrying several artist names."""
    return artists.artist_name_variants(read_song_rows(spark, folder))


def yearly_hotness(spark, folder):
    """Mean song hotness of the distinct tracks of each known year."""
    return distributions.yearly_hotness(songs_of(spark, folder))


def track_version_history(spark, folder):
    """Each track's delivered versions and what changed between them."""
    return quality.track_version_history(read_song_rows(spark, folder))


# ---- the current catalogue, one row per track ------------------------------

def current_tracks(spark, folder):
    """The newest version of each track, typed, with its mode."""
    return latest_per_track(songs_of(spark, folder), (*typed.TYPED_SONG_COLUMNS, "mode"))


def similar_sounding_songs(spark, folder):
    """Each track's five closest others in tempo, loudness and duration, for playlists."""
    return tracks.similar_sounding_songs(current_tracks(spark, folder))


def catalogue_rollup(spark, folder):
    """Tracks and mean hotness by year, key and mode, with every subtotal."""
    return tracks.catalogue_rollup(current_tracks(spark, folder))


def artist_hotness_as_of(spark, folder):
    """Each delivered line with the artist hotness known just before it, for
    training data that holds nothing from later."""
    return tracks.artist_hotness_as_of(songs_of(spark, folder))


def frequent_term_sets(spark, folder):
    """Combinations of terms that many artists hold together."""
    return genres.frequent_term_sets(terms_of(spark, folder))


def misspelt_artist_names(spark, folder):
    """For each artist id the other id with the same or a nearly equal name."""
    return artists.misspelt_artist_names(read_song_rows(spark, folder))


def featured_artist_rank(spark, folder):
    """Artists ranked by who features them in track titles."""
    songs = typed_songs(read_song_rows(spark, folder), extra=("artist_name",))
    return features.featured_artist_rank(
        latest_per_track(songs, ("track_id", "artist_id", "artist_name", "title")))


def genre_hotness_by_month(spark, folder):
    """Each term's mean artist hotness at every month's end."""
    return genres.genre_hotness_by_month(songs_of(spark, folder), terms_of(spark, folder))


def delivery_impact_report(spark, folder, out_dir=None, mode="errorifexists"):
    """What the staged song and tag files would change in the thirteen results."""
    return report.delivery_impact(
        read_song_rows(spark, folder), read_term_rows(spark, folder),
        read_song_files(spark, folder), read_term_files(spark, folder),
        out_dir or fresh_work_dir(spark, "delivery-impact"), mode)
