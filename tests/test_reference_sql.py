"""Each query against its reference statement in DuckDB over the same sf0.01 tables."""

import pytest

from tessellate.plans import graph, graph_sql, matrix, matrix_sql, ratings, ratings_sql
from tests.compare import assert_same_rows, duckdb_rows

CASES = {
    "ratings_read_permissive": (ratings.ratings_read_permissive, ratings_sql.RATINGS_READ_PERMISSIVE_SQL),
    "user_average": (ratings.user_average, ratings_sql.USER_AVERAGE_SQL),
    "user_average_truncate": (ratings.user_average_truncate, ratings_sql.USER_AVERAGE_TRUNCATE_SQL),
    "user_scores_roundtrip": (ratings.user_scores_roundtrip, ratings_sql.USER_SCORES_ROUNDTRIP_SQL),
    "ratings_histogram_lenient": (ratings.ratings_histogram_lenient, ratings_sql.RATING_HISTOGRAM_SQL),
    "histogram_preview": (ratings.histogram_preview, ratings_sql.HISTOGRAM_PREVIEW_SQL),
    "rating_value_counts": (ratings.rating_value_counts, ratings_sql.RATING_VALUE_COUNTS_SQL),
    "user_activity_histogram": (ratings.user_activity_histogram, ratings_sql.USER_ACTIVITY_HISTOGRAM_SQL),
    "top_raters": (ratings.top_raters, ratings_sql.TOP_RATERS_SQL),
    "histogram_by_country": (ratings.histogram_by_country, ratings_sql.HISTOGRAM_BY_COUNTRY_SQL),
    "ratings_ingest": (ratings.ratings_ingest, ratings_sql.RATINGS_INGEST_SQL),
    "ratings_quarantine": (ratings.ratings_quarantine, ratings_sql.RATINGS_QUARANTINE_SQL),
    "item_average": (ratings.item_average, ratings_sql.ITEM_AVERAGE_SQL),
    "top_items_by_mean": (ratings.top_items_by_mean, ratings_sql.TOP_ITEMS_BY_MEAN_SQL),
    "ratings_per_month": (ratings.ratings_per_month, ratings_sql.RATINGS_PER_MONTH_SQL),
    "repeated_ratings": (ratings.repeated_ratings, ratings_sql.REPEATED_RATINGS_SQL),
    "clean_dump": (ratings.clean_dump, ratings_sql.CLEAN_DUMP_SQL),
    "genre_trends": (ratings.genre_trends, ratings_sql.GENRE_TRENDS_SQL),
    "rating_history": (ratings.rating_history, ratings_sql.RATING_HISTORY_SQL),
    "signup_retention": (ratings.signup_retention, ratings_sql.SIGNUP_RETENTION_SQL),
    "feed_dedupe": (ratings.feed_dedupe, ratings_sql.FEED_DEDUPE_SQL),
    "feed_current_ratings": (ratings.feed_current_ratings, ratings_sql.FEED_CURRENT_RATINGS_SQL),
    "adjacency_read": (graph.adjacency_read, graph_sql.ADJACENCY_READ_SQL),
    "graph_edges": (graph.graph_edges, graph_sql.GRAPH_EDGES_SQL),
    "build_graph": (graph.build_graph, graph_sql.BUILD_GRAPH_SQL),
    "aggregate_messages": (graph.aggregate_messages, graph_sql.AGGREGATE_MESSAGES_SQL),
    "min_label_5": (graph.min_label_5, graph_sql.MIN_LABEL_5_SQL),
    "min_label_dangling_drop": (graph.min_label_dangling_drop, graph_sql.MIN_LABEL_DANGLING_DROP_SQL),
    "min_label_dangling_zero": (graph.min_label_dangling_zero, graph_sql.MIN_LABEL_DANGLING_ZERO_SQL),
    "component_sizes": (graph.component_sizes, graph_sql.COMPONENT_SIZES_SQL),
    "connected_components": (graph.connected_components, graph_sql.CONNECTED_COMPONENTS_SQL),
    "component_size_distribution": (graph.component_size_distribution, graph_sql.COMPONENT_SIZE_DISTRIBUTION_SQL),
    "largest_components": (graph.largest_components, graph_sql.LARGEST_COMPONENTS_SQL),
    "vertex_degrees": (graph.vertex_degrees, graph_sql.VERTEX_DEGREES_SQL),
    "in_degree_histogram": (graph.in_degree_histogram, graph_sql.IN_DEGREE_HISTOGRAM_SQL),
    "dangling_vertices": (graph.dangling_vertices, graph_sql.DANGLING_VERTICES_SQL),
    "edge_reciprocity": (graph.edge_reciprocity, graph_sql.EDGE_RECIPROCITY_SQL),
    "triangle_counts": (graph.triangle_counts, graph_sql.TRIANGLE_COUNTS_SQL),
    "similar_items": (ratings.similar_items, ratings_sql.SIMILAR_ITEMS_SQL),
    "graph_ingest": (graph.graph_ingest, graph_sql.GRAPH_INGEST_SQL),
    "coo_read": (matrix.coo_read, matrix_sql.COO_READ_SQL),
    "coo_repeated_cells": (matrix.coo_repeated_cells, matrix_sql.COO_REPEATED_CELLS_SQL),
    "matrix_ingest": (matrix.matrix_ingest, matrix_sql.MATRIX_INGEST_SQL),
    "matrix_add": (matrix.matrix_add, matrix_sql.MATRIX_ADD_SQL),
    "matrix_add_inner": (matrix.matrix_add_inner, matrix_sql.MATRIX_ADD_INNER_SQL),
    "blocks_roundtrip": (matrix.blocks_roundtrip, matrix_sql.BLOCKS_ROUNDTRIP_SQL),
    "block_density": (matrix.block_density, matrix_sql.BLOCK_DENSITY_SQL),
    "matrix_multiply": (matrix.matrix_multiply, matrix_sql.MATRIX_MULTIPLY_SQL),
    "matrix_stats": (matrix.matrix_stats, matrix_sql.MATRIX_STATS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, sf001, name):
    query, sql = CASES[name]
    df = query(spark, sf001)
    columns, expected = duckdb_rows(sf001, sql)
    assert df.columns == columns
    assert_same_rows([tuple(r) for r in df.collect()], expected)


ODD_CASES = [
    "feed_dedupe", "feed_current_ratings", "user_average", "ratings_ingest", "ratings_quarantine", "item_average",
    "min_label_5", "connected_components", "vertex_degrees", "matrix_add", "coo_repeated_cells", "matrix_multiply",
    "triangle_counts", "similar_items",
    "clean_dump", "genre_trends", "rating_history", "signup_retention",
]


@pytest.mark.parametrize("name", ODD_CASES)
def test_query_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    import os

    folder = os.path.join(data_dir, "odd")
    query, sql = CASES[name]
    df = query(spark, folder)
    columns, expected = duckdb_rows(folder, sql)
    assert df.columns == columns
    assert_same_rows([tuple(r) for r in df.collect()], expected)
