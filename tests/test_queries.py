"""Each query against its DuckDB statement over the same tables, at the smallest scale and on odd rows."""

from __future__ import annotations

import pytest
from tidewater.plans import  silver


ODD_CASES = ("permit_current_state", "account_current_state", "txn_current_state", "commodity_current_state",
             "permit_history_intervals", "account_running_balance", "top_accounts_per_day", "orphan_references",
             "late_change_report", "offset_gap_report", "customer_current_state", "clean_bronze_customers")


# Silver columns of the three permit routes that carry data, in order.
SILVER_COLUMNS = {
    "silver.tb_cb_lpco": [
        "__iceberg_table", "lpco_no", "lpco_sn", "apfm_refno", "apfm_refno_sn", "lpco_id", "lpco_cd", "rst_tp_cd",
        "lpco_issu_dt", "lpco_exdt", "isagc_cd", "orginl_prt_cnt", "copy_prt_cnt", "cdrels_rqst_dt",
        "cdrels_rqst_yn", "cdrels_aprvl_yn", "cdrels_perm_issu_dt", "cdrels_perm_no", "del_yn", "frst_regst_id",
        "frst_rgsr_dttm", "last_modfr_id", "last_mod_dttm", "amdt_rsn_tp_cd", "amdt_rsn_cn", "amdt_dt",
        "lpco_amdt_rst_cd", "cncl_rsn_tp_cd", "cncl_rsn_cn", "cncl_dt", "lpco_cncl_rst_cd", "use_yn"],
    "silver.tb_cb_lpco_cmdt": [
        "__iceberg_table", "apfm_refno", "apfm_refno_sn", "lpco_cmdt_sn", "cmdt_sn", "lpco_no", "lpco_sn",
        "rst_tp_cd", "um_tp_cd", "apv_unit_val", "rjct_unit_val", "rtent_unit_val", "del_yn", "frst_regst_id",
        "frst_rgsr_dttm", "last_modfr_id", "last_mod_dttm", "use_yn"],
    "silver.tb_cb_lpco_mpng": [
        "__iceberg_table", "lpco_mpng_id", "cbra_cd", "apfm_cd", "lpco_cd", "cmdt_hs_grp_id", "cmdt_hs_cd",
        "cmdt_spcfn_cd", "cd_grp_id", "cd_val", "lgsl_cn", "apfm_url", "vald_strt_dt", "vald_end_dt", "lpco_url",
        "vald_prid_dd", "use_yn", "del_yn", "frst_regst_id", "frst_rgsr_dttm", "last_modfr_id", "last_mod_dttm",
        "list_view_yn", "mpng_tp_cd", "sort_ord", "rmk"],
}


def test_silver_catalog_columns_in_order(spark, data_dir):
    listed = {r["table_name"]: (list(r["columns"]), r["rows"])
              for r in silver.silver_catalog_listing(spark, data_dir).collect()}
    for table, columns in SILVER_COLUMNS.items():
        assert listed[table][0] == columns
    routes = {r["table_id"]: r["column_count"] for r in silver.bronze_to_silver_routes(spark, data_dir).collect()}
    assert routes == {t: len(c) for t, c in SILVER_COLUMNS.items()}
