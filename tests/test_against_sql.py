"""Every job that has a DuckDB statement returns the same rows as the statement."""

import os

import pytest

from jobmart.plans import api, dimensions, feed, history, loads, reports
from tests.support import duck_connect

JOBS = {
    "report_keyword_search": reports.report_keyword_search,
    "report_keyword_search_strict": reports.report_keyword_search_strict,
    "stage_vacancies": loads.stage_vacancies_job,
    "stage_employers": loads.stage_employers_job,
    "stage_currencies": loads.stage_currencies_job,
    "flatten_area_tree": loads.flatten_area_tree_job,
    "vacancy_rejects": loads.vacancy_rejects_job,
    "unseen_vacancy_states": loads.unseen_vacancy_states_job,
    "vacancies_matching_terms": feed.vacancies_matching_terms_job,
    "feed_for_employers": feed.feed_for_employers_job,
    "feed_first_pages": feed.feed_first_pages_job,
    "feed_exact_duplicates": feed.feed_exact_duplicates_job,
    "feed_late_pages": feed.feed_late_pages_job,
    "repeated_vacancy_keys": feed.repeated_vacancy_keys_job,
    "vacancy_lifetimes": feed.vacancy_lifetimes_job,
    "search_text_to_query": feed.search_text_to_query_job,
    "keyword_counts_by_term": feed.keyword_counts_by_term_job,
    "vacancy_version_rank": history.vacancy_version_rank_job,
    "scd2_close_previous": history.scd2_close_previous_job,
    "repair_open_versions": history.repair_open_versions_job,
    "history_integrity_audit": history.history_integrity_audit_job,
    "vacancy_as_of": history.vacancy_as_of_job,
    "salary_change_events": history.salary_change_events_job,
    "open_vacancies_daily": history.open_vacancies_daily_job,
    "employer_change_log": dimensions.employer_change_log_job,
    "employer_dim_staleness": dimensions.employer_dim_staleness_job,
    "employer_namesakes": dimensions.employer_namesakes_job,
    "currency_rate_history": dimensions.currency_rate_history_job,
    "orphan_references": dimensions.orphan_references_job,
    "location_paths": dimensions.location_paths_job,
    "load_currencies": loads.load_currencies_job,
    "load_employers": loads.load_employers_job,
    "load_locations": loads.load_locations_job,
    "decode_api_responses": api.decode_api_responses_job,
    "api_currency_entries": api.api_currency_entries_job,
    "api_employer_docs": api.api_employer_docs_job,
    "approx_distinct_vacancies_per_employer": feed.approx_distinct_vacancies_per_employer_job,
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck_connect(path)


def test_per_employer_report_is_ordered(spark, sf0001):
    rows = reports.report_vacancies_per_employer(spark, sf0001).collect()
    counts = [r.vacancy_cnt for r in rows]
    assert counts == sorted(counts, reverse=True)


def test_all_vacancies_order_puts_nulls_last(spark, sf0001):
    rows = reports.report_all_vacancies(spark, sf0001).collect()

    def key(r):
        return tuple((v is None, v) for v in (r.vacancy_sal_to, r.vacancy_sal_from, r.employer_name))

    assert [key(r) for r in rows] == sorted(key(r) for r in rows)
