"""The jobs restated as plain DuckDB SQL, to test the Spark jobs against.

Each constant computes what the job of the same name returns, written the
simplest way: straight EXISTS subqueries and band predicates instead of the
binned joins the Spark jobs use, so a test that compares both checks the
binning independently. The SQL reads the source tables as views named after
them (``itau_debito``, ``scotia_debito``, ...).
"""

from __future__ import annotations

# Strict date rule: whole text exactly yyyy-MM-dd or dd/MM/yyyy, real day.
_DATE = """case
  when regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') then try_strptime({c}, '%Y-%m-%d')::date
  when regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') then try_strptime({c}, '%d/%m/%Y')::date
end"""

# Plain number after trimming spaces: optional sign, digits, optional .digits.
_PLAIN = """case when regexp_full_match(trim({t}, ' '), '[+-]?[0-9]+([.][0-9]+)?')
  then try_cast(trim({t}, ' ') as decimal(18,6)) end"""

# Bank-neutral comma/dot rule applied before the plain-number test.
_COMMA_DOT = """case when contains({c}, ',') and contains({c}, '.') then replace({c}, ',', '')
  when contains({c}, ',') then replace({c}, ',', '.') else {c} end"""


def date_sql(c: str) -> str:
    return _DATE.format(c=c)


def plain_sql(c: str) -> str:
    return _PLAIN.format(t=c)


def amount_sql(c: str) -> str:
    return _PLAIN.format(t=_COMMA_DOT.format(c=c))


STANDARDIZED_SQL = f"""
with itau_kept as (
  select * from itau_debito
  where not coalesce(ends_with(concepto, 'SALDO ANTERIOR') or ends_with(concepto, 'SALDO FINAL'), false)
), bbva_kept as (
  select * from bbva_debito where fecha is not null
), standardized as (
  select 'itau' as bank_code, null::varchar as account_id_raw, {date_sql('fecha')} as transaction_date,
         null::date as value_date, concepto as description, referencia as reference_number,
         abs({plain_sql('debito')}) as debit_amount, abs({plain_sql('credito')}) as credit_amount,
         {plain_sql('saldo')} as balance_amount, 'UYU' as currency, _sdc_filename as source_file,
         _sdc_stream as source_stream, _sdc_batched_at as ingested_at
  from itau_kept
  union all
  select 'scotia', suc, {date_sql('fecha')}, {date_sql('fecha_valor')}, descripcion, comprobante,
         abs({amount_sql('debito')}), abs({amount_sql('credito')}), null::decimal(18,6), 'UYU',
         _sdc_filename, _sdc_stream, _sdc_batched_at
  from scotia_debito
  union all
  select 'bbva', null, {date_sql('fecha')}, null, concepto, referencia,
         abs({amount_sql('debito')}), abs({amount_sql('credito')}), {amount_sql('saldo')}, 'UYU',
         _sdc_filename, _sdc_stream, _sdc_batched_at
  from bbva_kept
), hashed as (
  select *, md5(concat_ws('|', coalesce(bank_code, ''), coalesce(strftime(transaction_date, '%Y-%m-%d'), ''),
             coalesce(reference_number, ''), coalesce(description, ''),
             coalesce(cast(debit_amount as varchar), ''), coalesce(cast(credit_amount as varchar), ''))) as row_hash
  from standardized where transaction_date is not null
), dedup as (
  select * from hashed
  qualify row_number() over (partition by row_hash order by ingested_at desc, source_file desc,
      account_id_raw asc nulls first, value_date asc nulls first, balance_amount asc nulls first) = 1
), credit_hits as (
  select distinct c.row_hash from hashed c
  where coalesce(c.credit_amount, 0) > 0 and exists (
    select 1 from hashed d
    where coalesce(d.debit_amount, 0) > 0 and d.bank_code <> c.bank_code
      and round(d.debit_amount, 2) = round(c.credit_amount, 2)
      and d.transaction_date between c.transaction_date - 7 and c.transaction_date)
), debit_hits as (
  select distinct d.row_hash from hashed d
  where coalesce(d.debit_amount, 0) > 0 and exists (
    select 1 from hashed c
    where coalesce(c.credit_amount, 0) > 0 and c.bank_code <> d.bank_code
      and round(c.credit_amount, 2) = round(d.debit_amount, 2)
      and c.transaction_date between d.transaction_date and d.transaction_date + 7)
), flags as (
  select x.row_hash, ch.row_hash is not null as credit_matched, dh.row_hash is not null as debit_matched
  from dedup x left join credit_hits ch using (row_hash) left join debit_hits dh using (row_hash)
), silver as (
  select x.bank_code, x.account_id_raw, x.transaction_date, x.value_date, x.description, x.reference_number,
         x.debit_amount, x.credit_amount, x.balance_amount, x.currency, x.source_file, x.source_stream,
         x.ingested_at,
         case when (coalesce(x.credit_amount, 0) > 0 and f.credit_matched)
                or (coalesce(x.debit_amount, 0) > 0 and f.debit_matched) then 'internal_transfer'
              when coalesce(x.credit_amount, 0) > 0 and coalesce(x.debit_amount, 0) = 0 then 'income'
              else 'expense' end as movement_type,
         x.row_hash
  from dedup x join flags f using (row_hash)
), fact as (
  select row_hash as transaction_id, bank_code, cast(strftime(transaction_date, '%Y%m%d') as bigint) as transaction_date_key,
         transaction_date, value_date, description, reference_number, debit_amount, credit_amount, movement_type,
         cast(case when movement_type = 'income' then coalesce(credit_amount, 0) else 0 end as decimal(18,6)) as income_amount,
         cast(case when movement_type = 'expense' then coalesce(debit_amount, 0) else 0 end as decimal(18,6)) as expense_amount,
         movement_type = 'internal_transfer' as is_internal_transfer,
         currency, source_file, source_stream, ingested_at, row_hash
  from silver
), monthly as (
  select strftime(transaction_date, '%Y-%m') as year_month, bank_code,
         sum(income_amount) as income_month, sum(expense_amount) as expense_month,
         count(*)::bigint as movements_count, count_if(movement_type = 'internal_transfer')::bigint as internal_transfer_count
  from fact group by all
), monthly_total as (
  select year_month, 'all_banks' as bank_scope, sum(income_month) as income_month, sum(expense_month) as expense_month,
         sum(movements_count)::bigint as movements_count, sum(internal_transfer_count)::bigint as internal_transfer_count
  from monthly group by year_month
)
"""

SILVER_LEDGER_SQL = STANDARDIZED_SQL + "select * from silver"
ROW_HASHES_SQL = STANDARDIZED_SQL + "select * from hashed"
DEDUP_LATEST_SQL = STANDARDIZED_SQL + "select * from dedup"
MATCH_TRANSFER_CREDITS_SQL = STANDARDIZED_SQL + "select row_hash from credit_hits"
MATCH_TRANSFER_DEBITS_SQL = STANDARDIZED_SQL + "select row_hash from debit_hits"
FLAG_TRANSFERS_SQL = STANDARDIZED_SQL + "select row_hash, credit_matched, debit_matched from flags"
CLASSIFY_MOVEMENTS_SQL = STANDARDIZED_SQL + "select row_hash, movement_type from silver"
FACT_TRANSACTIONS_SQL = STANDARDIZED_SQL + "select * from fact"
MONTHLY_CASHFLOW_SQL = STANDARDIZED_SQL + "select * from monthly"
MONTHLY_CASHFLOW_TOTAL_SQL = STANDARDIZED_SQL + "select * from monthly_total"

TRANSFER_PAIRS_SQL = STANDARDIZED_SQL + """
select d.row_hash as debit_hash, c.row_hash as credit_hash, d.bank_code as debit_bank, c.bank_code as credit_bank,
       round(d.debit_amount, 2)::decimal(18,2) as amount, d.transaction_date as debit_date,
       c.transaction_date as credit_date, (c.transaction_date - d.transaction_date)::integer as lag_days
from dedup d join dedup c
  on coalesce(d.debit_amount, 0) > 0 and coalesce(c.credit_amount, 0) > 0 and d.bank_code <> c.bank_code
 and round(d.debit_amount, 2) = round(c.credit_amount, 2)
 and c.transaction_date between d.transaction_date and d.transaction_date + 7
"""

STANDARDIZE_ITAU_SQL = STANDARDIZED_SQL + "select * exclude (row_hash) from (select *, null as row_hash from standardized) where bank_code = 'itau'"
STANDARDIZE_SCOTIA_SQL = STANDARDIZED_SQL + "select * exclude (row_hash) from (select *, null as row_hash from standardized) where bank_code = 'scotia'"
STANDARDIZE_BBVA_SQL = STANDARDIZED_SQL + "select * exclude (row_hash) from (select *, null as row_hash from standardized) where bank_code = 'bbva'"

DIM_DATE_SQL = STANDARDIZED_SQL + """
select cast(strftime(d, '%Y%m%d') as bigint) as date_key, d::date as date_value, year(d)::bigint as year,
       month(d)::bigint as month, day(d)::bigint as day, strftime(d, '%Y-%m') as year_month,
       quarter(d)::bigint as quarter, month(d)::bigint as month_of_semester,
       (case when month(d) <= 6 then 1 else 2 end)::bigint as semester,
       strftime(d, '%Y') || '-S' || (case when month(d) <= 6 then 1 else 2 end) as year_semester,
       dayofweek(d) in (0, 6) as is_weekend
from (select unnest(generate_series(min(transaction_date), max(transaction_date), interval 1 day))::date as d
      from silver having count(*) > 0)
"""

_ROLLUP = STANDARDIZED_SQL + """
select {keys}, bank_code, sum(income_amount) as income_{grain}, sum(expense_amount) as expense_{grain},
       count(*)::bigint as movements_count, count_if(movement_type = 'internal_transfer')::bigint as internal_transfer_count
from (select *, strftime(transaction_date, '%Y') as year, quarter(transaction_date)::bigint as quarter,
             (case when month(transaction_date) <= 6 then 1 else 2 end)::bigint as semester from fact)
group by all
"""


def _rollup(keys: str, grain: str) -> str:
    return _ROLLUP.replace("{keys}", keys).replace("{grain}", grain)


QUARTERLY_CASHFLOW_SQL = (
    "select year, quarter, year || '-Q' || quarter as year_quarter, bank_code, income_quarter, expense_quarter, "
    "movements_count, internal_transfer_count from ("
    + _rollup("year, quarter", "quarter")
    + ")"
)
SEMESTER_CASHFLOW_SQL = (
    "select year, semester, year || '-S' || semester as year_semester, bank_code, income_semester, expense_semester, "
    "movements_count, internal_transfer_count from ("
    + _rollup("year, semester", "semester")
    + ")"
)
YEARLY_CASHFLOW_SQL = _rollup("year", "year")

NORMALIZE_DATES_SQL = f"""
select raw_text, {date_sql('raw_text')} as parsed, count(*)::bigint as occurrences from (
  select fecha as raw_text from itau_debito union all select fecha from scotia_debito
  union all select fecha_valor from scotia_debito union all select fecha from bbva_debito)
where raw_text is not null group by raw_text
"""

NORMALIZE_AMOUNTS_SQL = f"""
select raw_text, {amount_sql('raw_text')} as parsed, count(*)::bigint as occurrences from (
  select debito as raw_text from scotia_debito union all select credito from scotia_debito
  union all select debito from bbva_debito union all select credito from bbva_debito
  union all select saldo from bbva_debito)
where raw_text is not null group by raw_text
"""

DROP_BALANCE_ROWS_SQL = """
select * from itau_debito
where not coalesce(ends_with(concepto, 'SALDO ANTERIOR') or ends_with(concepto, 'SALDO FINAL'), false)
"""

DROP_BLANK_ROWS_SQL = "select * from bbva_debito where fecha is not null"


# ---------------------------------------------------------------- investment cycles

def _kw(words: tuple[str, ...], extra: str = "") -> str:
    ors = " or ".join(f"contains(lower(description), '{w}')" for w in words)
    return f"coalesce(({ors}{extra}), false)"


K1 = _kw(("inversion", "reten", "rescate", "plazo", "fondo", "renta"))
K2 = _kw(("let", "inversion"), " or starts_with(description, 'DEB. VARIOS')")
K3 = _kw(("let", "inversion", "cambios"))
K4 = _kw(("inversion", "letra", "fondo", "plazo", "renta", "rescate", "vto", "vencimiento"))
K5 = _kw(("inversion", "letra", "fondo", "plazo"))
K6 = _kw(("inversion", "reten", "rescate", "plazo", "fondo"), " or lower(description) like '%vto%letra%'")

_CYCLE_CTES = STANDARDIZED_SQL + f""", itau as (
  select * from silver where bank_code = 'itau'
), all_debits as (
  select row_hash as debit_hash, transaction_date as debit_date, description as debit_desc,
         coalesce(debit_amount, 0) as debit_amt, description from itau where coalesce(debit_amount, 0) > 0
), all_rows_as_credits as (
  select row_hash as credit_hash, transaction_date as credit_date, description as credit_desc,
         coalesce(credit_amount, 0) as credit_amt, description from itau
), exact_all as (
  select debit_date, debit_desc, debit_amt as amount, credit_date, credit_desc,
         (credit_date - debit_date)::integer as cycle_days, debit_hash, credit_hash
  from all_debits d left join all_rows_as_credits c
    on abs(c.credit_amt - d.debit_amt) < 0.01 and c.credit_date between d.debit_date and d.debit_date + 180
), exact_top as (
  select * from exact_all
  order by debit_date desc, debit_hash asc, credit_date asc nulls last, credit_hash asc nulls last limit 20
), term as (
  select strftime(debit_date, '%Y-%m') as month_debit, debit_date, strftime(credit_date, '%Y-%m') as month_credit,
         credit_date, debit_amt, credit_amt, (credit_date - debit_date)::integer as days_held, debit_hash, credit_hash
  from (select * from all_debits where {K2}) d
  left join (select * from all_rows_as_credits where credit_amt > 0 and {K3}) c
    on c.credit_amt between d.debit_amt * 0.85 and d.debit_amt * 1.15
   and c.credit_date between d.debit_date + 150 and d.debit_date + 210
), fee as (
  select debit_date, debit_desc, debit_amt, credit_date, credit_desc, credit_amt,
         (credit_date - debit_date)::integer as cycle_days, (credit_date - debit_date)::integer as days,
         (((2 * 10000 * abs(credit_amt * 1000000 - debit_amt * 1000000)::hugeint + (debit_amt * 1000000)::hugeint)
           // (2 * (debit_amt * 1000000)::hugeint)) / 100)::decimal(10,2) as commission_pct,
         debit_hash, credit_hash
  from all_debits d join (select * from all_rows_as_credits where credit_amt > 0) c
    on c.credit_amt between d.debit_amt * 0.95 and d.debit_amt * 1.05
   and c.credit_date between d.debit_date + 150 and d.debit_date + 210
), open_top as (
  select debit_date, debit_desc, debit_amt, credit_date, credit_desc, credit_amt,
         (credit_date - debit_date)::integer as cycle_days, debit_hash, credit_hash
  from (select * from all_debits where {K5}) d
  left join (select * from all_rows_as_credits where credit_amt > 0) c
    on c.credit_amt between d.debit_amt * 0.90 and d.debit_amt * 1.10 and c.credit_date >= d.debit_date
  order by debit_date desc, debit_hash asc, credit_date asc nulls last, credit_hash asc nulls last limit 30
), profile as (
  select description, count(*)::bigint as freq, sum(coalesce(debit_amount, 0)) as total_debits,
         sum(coalesce(credit_amount, 0)) as total_credits
  from itau where {K4} group by description
), match_summary as (
  select 'exact_cycles' as report, count(credit_date)::bigint as matched, count_if(credit_date is null)::bigint as unmatched from exact_top
  union all
  select 'open_cycles', count(credit_date)::bigint, count_if(credit_date is null)::bigint from open_top
)
"""

EXACT_CYCLES_ALL_SQL = _CYCLE_CTES + "select * from exact_all"
EXACT_CYCLES_SQL = _CYCLE_CTES + "select * from exact_top"
TERM_CYCLES_SQL = _CYCLE_CTES + "select * from term"
FEE_CYCLES_SQL = _CYCLE_CTES + "select * from fee"
OPEN_CYCLES_SQL = _CYCLE_CTES + "select * from open_top"
INVESTMENT_DESCRIPTIONS_SQL = _CYCLE_CTES + f"select distinct description from itau where {K1}"
DESCRIPTION_PROFILE_SQL = _CYCLE_CTES + "select * from profile"
INVESTMENT_ACTIVITY_SQL = _CYCLE_CTES + f"""
select strftime(transaction_date, '%Y-%m') as ym, description, count(*)::bigint as cnt,
       sum(coalesce(debit_amount, 0)) + sum(coalesce(credit_amount, 0)) as total_amt,
       sum(coalesce(debit_amount, 0)) as debit_amt, sum(coalesce(credit_amount, 0)) as credit_amt
from itau where {K6} group by all
"""
CYCLE_MATCH_SUMMARY_SQL = _CYCLE_CTES + "select * from match_summary"
INVESTMENT_OVERVIEW_SQL = _CYCLE_CTES + """
select (select count(*) from profile)::bigint as descriptions, (select count(*) from fee)::bigint as fee_cycle_pairs,
       (select matched from match_summary where report = 'open_cycles') as open_matched,
       (select unmatched from match_summary where report = 'open_cycles') as open_unmatched
"""
CYCLE_MONTHLY_IMPACT_SQL = _CYCLE_CTES + """
, legs as (
  select month_debit as month, debit_amt as debits, 0 as credits,
         case when credit_hash is not null then month_debit || ' → ' || month_credit || ' (' || days_held || 'd): $'
              || format('{:,}', round(debit_amt)::bigint) || ' → $' || format('{:,}', round(credit_amt)::bigint) end as note,
         debit_date, credit_date, debit_hash, credit_hash
  from term
  union all
  select month_credit, 0, credit_amt, null, null, null, null, null from term where credit_hash is not null
)
select month, coalesce(sum(debits), 0) as debits, coalesce(sum(credits), 0) as credits,
       coalesce(sum(credits), 0) - coalesce(sum(debits), 0) as net, count(note)::bigint as cycles_opened,
       coalesce(string_agg(note, ' | ' order by debit_date, credit_date, debit_hash, credit_hash), 'Credit month') as notes
from legs group by month
"""
CYCLE_MONTHLY_TOTALS_ONCE_SQL = _CYCLE_CTES + """
, legs as (
  select month, amt as debits, 0 as credits from (select distinct month_debit as month, debit_hash, debit_amt as amt from term)
  union all
  select month, 0, amt from (select distinct month_credit as month, credit_hash, credit_amt as amt from term where credit_hash is not null)
)
select month, sum(debits) as debits, sum(credits) as credits, sum(credits) - sum(debits) as net from legs group by month
"""
KEYWORD_MATCHES_SQL = STANDARDIZED_SQL + f"""
select row_hash, 'K1' as keyword_set from silver where {K1}
union all select row_hash, 'K2' from silver where {K2}
union all select row_hash, 'K3' from silver where {K3}
union all select row_hash, 'K4' from silver where {K4}
union all select row_hash, 'K5' from silver where {K5}
union all select row_hash, 'K6' from silver where {K6}
"""

# ---------------------------------------------------------------- reports

FILTER_SCOPE_SQL = STANDARDIZED_SQL + """
select * from silver where bank_code = 'scotia' and movement_type = 'expense'
  and transaction_date between date '2023-06-01' and date '2023-06-30'
"""

_IMBALANCE = STANDARDIZED_SQL + """, imbalance as (
  select ym, 'itau' as bank_code, count(*)::bigint as transactions,
         sum(coalesce(debit_amount, 0)) as total_debit_all, sum(coalesce(credit_amount, 0)) as total_credit_all,
         coalesce(sum(case when movement_type = 'expense' then coalesce(debit_amount, 0) end), 0) as total_expense,
         coalesce(sum(case when movement_type = 'income' then coalesce(credit_amount, 0) end), 0) as total_income,
         round(coalesce(sum(case when movement_type = 'expense' then coalesce(debit_amount, 0) end), 0)
             - coalesce(sum(case when movement_type = 'income' then coalesce(credit_amount, 0) end), 0), 2) as net_flow,
         coalesce(sum(case when movement_type = 'internal_transfer' then coalesce(debit_amount, 0) + coalesce(credit_amount, 0) end), 0)
             as internal_transfer_amt
  from (select *, strftime(transaction_date, '%Y-%m') as ym from silver where bank_code = 'itau')
  group by ym order by ym desc limit 12
)
"""
MONTHLY_IMBALANCE_SQL = _IMBALANCE + """
select *, case when net_flow > 10000 then 'DEBIT' when net_flow < -10000 then 'CREDIT' else 'BALANCED' end as flag from imbalance
"""
FOCUS_MONTH_SQL = "select * from (" + MONTHLY_IMBALANCE_SQL + ") where ym = '2024-06'"

_TRAILING = STANDARDIZED_SQL + """, last12 as (
  select * from monthly_total order by year_month desc limit 12
)
"""
TRAILING_DETAIL_SQL = _TRAILING + """
select year_month, income_month, expense_month, income_month - expense_month as net_amount, movements_count,
       internal_transfer_count,
       case when income_month - expense_month > 1000 then 'Surplus'
            when income_month - expense_month < -1000 then 'Deficit' else 'Balanced' end as status
from last12
"""
TRAILING_SUMMARY_SQL = _TRAILING + """
select months_included, start_month, end_month, total_income, total_expense, total_income - total_expense as net_amount,
       total_movements, total_transfers,
       case when total_income - total_expense > 1000 then 'Surplus'
            when total_income - total_expense < -1000 then 'Deficit' else 'Balanced' end as status
from (select count(*)::bigint as months_included, min(year_month) as start_month, max(year_month) as end_month,
             coalesce(sum(income_month), 0) as total_income, coalesce(sum(expense_month), 0) as total_expense,
             coalesce(sum(movements_count), 0)::bigint as total_movements,
             coalesce(sum(internal_transfer_count), 0)::bigint as total_transfers from last12)
"""

_INCOME = STANDARDIZED_SQL + """, income as (
  select * from fact where movement_type = 'income' and strftime(transaction_date, '%Y-%m') = '2023-06'
)
"""
INCOME_SUMMARY_SQL = _INCOME + """
select count(*)::bigint as income_rows, coalesce(sum(income_amount), 0) as total_income,
       count(distinct bank_code)::bigint as banks, count(distinct description)::bigint as descriptions from income
"""
INCOME_BY_BANK_SQL = _INCOME + """
select bank_code, count(*)::bigint as rows_count, sum(income_amount) as total_income from income group by bank_code
"""
TOP_INCOME_DESCRIPTIONS_SQL = _INCOME + """
select description, count(*)::bigint as rows_count, sum(income_amount) as total_income from income
group by description order by total_income desc, description asc nulls last limit 10
"""

# ---------------------------------------------------------------- reconciliation and tests

BRONZE_TOTALS_SQL = STANDARDIZED_SQL + f""", kept as (
  select 'itau' as bank_code, fecha, debito, credito from itau_kept
  union all select 'scotia', fecha, debito, credito from scotia_debito
  union all select 'bbva', fecha, debito, credito from bbva_kept
), raw as (
  select bank_code, strftime({date_sql('fecha')}, '%Y-%m') as year_month,
         replace(replace(debito, ' ', ''), ',', '.') as d, replace(replace(credito, ' ', ''), ',', '.') as c,
         debito, credito
  from kept
), readings as (
  select *, case when regexp_full_match(d, '[+-]?[0-9]+([.][0-9]+)?') then try_cast(d as decimal(28,6)) end as dv,
            case when regexp_full_match(c, '[+-]?[0-9]+([.][0-9]+)?') then try_cast(c as decimal(28,6)) end as cv
  from raw
)
select bank_code, year_month, count(*)::bigint as rows, coalesce(sum(dv), 0) as debit_total, coalesce(sum(cv), 0) as credit_total,
       (count_if(debito is not null and d <> '' and dv is null) + count_if(credito is not null and c <> '' and cv is null))::bigint as unparsed
from readings group by all
"""

SILVER_TOTALS_SQL = STANDARDIZED_SQL + """
select bank_code, strftime(transaction_date, '%Y-%m') as year_month, count(*)::bigint as rows,
       coalesce(sum(debit_amount), 0) as debit_total, coalesce(sum(credit_amount), 0) as credit_total
from silver group by all
"""
SILVER_TOTALS_BY_TYPE_SQL = STANDARDIZED_SQL + """
select bank_code, strftime(transaction_date, '%Y-%m') as year_month, movement_type, count(*)::bigint as rows,
       coalesce(sum(debit_amount), 0) as debit_total, coalesce(sum(credit_amount), 0) as credit_total
from silver group by all
"""
RECONCILE_LAYERS_SQL = STANDARDIZED_SQL + """, s as (
  select bank_code, strftime(transaction_date, '%Y-%m') as year_month,
         coalesce(sum(case when movement_type = 'expense' then debit_amount end), 0) as silver_expense,
         coalesce(sum(case when movement_type = 'income' then credit_amount end), 0) as silver_income,
         count(*)::bigint as silver_rows
  from silver group by all
)
select coalesce(s.bank_code, m.bank_code) as bank_code, coalesce(s.year_month, m.year_month) as year_month,
       coalesce(silver_expense, 0) as silver_expense, coalesce(silver_income, 0) as silver_income,
       coalesce(silver_rows, 0)::bigint as silver_rows, m.expense_month as gold_expense, m.income_month as gold_income,
       m.movements_count as gold_rows,
       case when m.year_month is null then 'NO_AGGREGATE'
            when abs(coalesce(silver_expense, 0) - m.expense_month) < 0.01 and abs(coalesce(silver_income, 0) - m.income_month) < 0.01
                 and coalesce(silver_rows, 0) = m.movements_count then 'OK' else 'SHIFT' end as status
from s full outer join monthly m on s.bank_code = m.bank_code and s.year_month = m.year_month
"""
AUDIT_FLOW_SQL = STANDARDIZED_SQL + f""", stages as (
  select 'itau' as bank_code, strftime({date_sql('fecha')}, '%Y-%m') as year_month, 'b' as s, 1 as n from itau_kept
  union all select 'scotia', strftime({date_sql('fecha')}, '%Y-%m'), 'b', 1 from scotia_debito
  union all select 'bbva', strftime({date_sql('fecha')}, '%Y-%m'), 'b', 1 from bbva_kept
  union all select bank_code, strftime(transaction_date, '%Y-%m'), 's', 1 from silver
  union all select bank_code, strftime(transaction_date, '%Y-%m'), 'f', 1 from fact
  union all select bank_code, year_month, 'g', movements_count from monthly
), counts as (
  select bank_code, year_month,
         coalesce(sum(case when s = 'b' then n end), 0)::bigint as bronze_rows,
         coalesce(sum(case when s = 's' then n end), 0)::bigint as silver_rows,
         coalesce(sum(case when s = 'f' then n end), 0)::bigint as fact_rows,
         coalesce(sum(case when s = 'g' then n end), 0)::bigint as gold_rows
  from stages group by all
)
select bank_code, year_month, bronze_rows, silver_rows, fact_rows, gold_rows,
       case when bronze_rows = silver_rows then 'OK' else 'LOSE' end as silver_status,
       bronze_rows - silver_rows as silver_lost,
       case when bronze_rows = 0 then 0 else round((bronze_rows - silver_rows) * 100 / bronze_rows::decimal(20,0), 2) end::decimal(10,2) as silver_lost_pct,
       case when silver_rows = fact_rows then 'OK' else 'LOSE' end as fact_status,
       silver_rows - fact_rows as fact_lost,
       case when silver_rows = 0 then 0 else round((silver_rows - fact_rows) * 100 / silver_rows::decimal(20,0), 2) end::decimal(10,2) as fact_lost_pct,
       bronze_rows <> silver_rows or silver_rows <> fact_rows as warning
from counts
"""

CHECK_NOT_NULL_SQL = STANDARDIZED_SQL + """, dd as (
  select cast(strftime(d, '%Y%m%d') as bigint) as date_key from
  (select unnest(generate_series(min(transaction_date), max(transaction_date), interval 1 day))::date as d from silver having count(*) > 0)
)
select 'stg_movimientos' as model, 'bank_code' as column_name, count_if(bank_code is null)::bigint as null_rows from silver
union all select 'stg_movimientos', 'transaction_date', count_if(transaction_date is null) from silver
union all select 'stg_movimientos', 'row_hash', count_if(row_hash is null) from silver
union all select 'dim_bank', 'bank_code', 0
union all select 'dim_date', 'date_key', count_if(date_key is null) from dd
union all select 'fact_transactions', 'transaction_id', count_if(transaction_id is null) from fact
union all select 'fact_transactions', 'bank_code', count_if(bank_code is null) from fact
union all select 'fact_transactions', 'transaction_date_key', count_if(transaction_date_key is null) from fact
union all select 'fact_transactions', 'movement_type', count_if(movement_type is null) from fact
union all select 'agg_monthly_cashflow', 'year_month', count_if(year_month is null) from monthly
union all select 'agg_monthly_cashflow', 'bank_code', count_if(bank_code is null) from monthly
union all select 'agg_monthly_cashflow_total', 'year_month', count_if(year_month is null) from monthly_total
"""
CHECK_UNIQUE_SQL = STANDARDIZED_SQL + """
select 'fact_transactions' as model, 'transaction_id' as column_name, transaction_id as value, count(*)::bigint as occurrences
from fact where transaction_id is not null group by transaction_id having count(*) > 1
"""
CHECK_ACCEPTED_VALUES_SQL = STANDARDIZED_SQL + """
select 'stg_movimientos' as model, 'bank_code' as column_name, bank_code as value, count(*)::bigint as rows
from silver where bank_code not in ('itau', 'scotia', 'bbva') group by bank_code
union all
select 'fact_transactions', 'movement_type', movement_type, count(*)::bigint
from fact where movement_type not in ('income', 'expense', 'internal_transfer') group by movement_type
"""
CHECK_RELATIONSHIPS_SQL = STANDARDIZED_SQL + """
select 'bank_code' as column_name, bank_code as value, count(*)::bigint as rows
from fact where bank_code not in ('bbva', 'itau', 'scotia') group by bank_code
"""
RUN_QUALITY_SUITE_SQL = """select model, column_name, 'not_null' as "check", null_rows as failures from (""" + CHECK_NOT_NULL_SQL + """)
union all select * from (values
  ('dim_bank', 'bank_code', 'unique', 0), ('dim_date', 'date_key', 'unique', 0),
  ('fact_transactions', 'transaction_id', 'unique', 0), ('stg_movimientos', 'bank_code', 'accepted_values', 0),
  ('fact_transactions', 'movement_type', 'accepted_values', 0), ('fact_transactions', 'bank_code', 'relationships', 0),
  ('fact_transactions', 'transaction_date_key', 'relationships', 0)) as t(model, column_name, "check", failures)
"""

ROLLUP_CONSISTENCY_SQL = STANDARDIZED_SQL + """
select bank_code, strftime(transaction_date, '%Y') as year, 'fact' as grain, sum(income_amount) as income,
       sum(expense_amount) as expense, count(*)::bigint as movements,
       count_if(movement_type = 'internal_transfer')::bigint as transfers
from fact group by all
union all
select bank_code, left(year_month, 4), 'month', sum(income_month), sum(expense_month), sum(movements_count)::bigint,
       sum(internal_transfer_count)::bigint from monthly group by all
union all
select bank_code, year, g, sum(income_amount), sum(expense_amount), count(*)::bigint,
       count_if(movement_type = 'internal_transfer')::bigint
from (select *, strftime(transaction_date, '%Y') as year, unnest(['quarter', 'semester', 'year']) as g from fact)
group by all
"""

PARSE_REJECT_COUNTS_SQL = f"""
with itau_kept as (
  select * from itau_debito
  where not coalesce(ends_with(concepto, 'SALDO ANTERIOR') or ends_with(concepto, 'SALDO FINAL'), false)
), bbva_kept as (select * from bbva_debito where fecha is not null),
vals as (
  select 'itau' as bank_code, 'fecha' as column_name, fecha as v, {date_sql('fecha')} is null as bad from itau_kept
  union all select 'itau', 'debito', debito, {plain_sql('debito')} is null from itau_kept
  union all select 'itau', 'credito', credito, {plain_sql('credito')} is null from itau_kept
  union all select 'itau', 'saldo', saldo, {plain_sql('saldo')} is null from itau_kept
  union all select 'scotia', 'fecha', fecha, {date_sql('fecha')} is null from scotia_debito
  union all select 'scotia', 'fecha_valor', fecha_valor, {date_sql('fecha_valor')} is null from scotia_debito
  union all select 'scotia', 'debito', debito, {amount_sql('debito')} is null from scotia_debito
  union all select 'scotia', 'credito', credito, {amount_sql('credito')} is null from scotia_debito
  union all select 'bbva', 'fecha', fecha, {date_sql('fecha')} is null from bbva_kept
  union all select 'bbva', 'debito', debito, {amount_sql('debito')} is null from bbva_kept
  union all select 'bbva', 'credito', credito, {amount_sql('credito')} is null from bbva_kept
  union all select 'bbva', 'saldo', saldo, {amount_sql('saldo')} is null from bbva_kept
)
select bank_code, column_name, count_if(v is not null and trim(v, ' ') <> '')::bigint as non_blank,
       count_if(v is not null and trim(v, ' ') <> '' and bad)::bigint as rejected
from vals group by all
"""

# ---------------------------------------------------------------- sources, sinks and quarantine

QUARANTINE_REJECTED_ROWS_SQL = STANDARDIZED_SQL + f""", raw_kept as (
  select 'itau' as bank_code, _sdc_filename, _sdc_batched_at, fecha, concepto as description,
         {date_sql('fecha')} as d, null::varchar as account_id_raw, null::date as value_date,
         {plain_sql('saldo')} as balance_amount, referencia as reference_number,
         abs({plain_sql('debito')}) as debit_amount, abs({plain_sql('credito')}) as credit_amount
  from itau_kept
  union all
  select 'scotia', _sdc_filename, _sdc_batched_at, fecha, descripcion, {date_sql('fecha')}, suc, {date_sql('fecha_valor')},
         null, comprobante, abs({amount_sql('debito')}), abs({amount_sql('credito')})
  from scotia_debito
  union all
  select 'bbva', _sdc_filename, _sdc_batched_at, fecha, concepto, {date_sql('fecha')}, null, null,
         {amount_sql('saldo')}, referencia, abs({amount_sql('debito')}), abs({amount_sql('credito')})
  from bbva_kept
), ranked as (
  select *, row_number() over (
      partition by md5(concat_ws('|', bank_code, strftime(d, '%Y-%m-%d'), coalesce(reference_number, ''),
                                 coalesce(description, ''), coalesce(cast(debit_amount as varchar), ''),
                                 coalesce(cast(credit_amount as varchar), '')))
      order by _sdc_batched_at desc, _sdc_filename desc, account_id_raw asc nulls first,
               value_date asc nulls first, balance_amount asc nulls first, fecha asc nulls first, description asc nulls first) as rn
  from raw_kept where d is not null
)
select 'itau' as bank_code, 'balance_row' as reason, _sdc_filename, _sdc_batched_at, fecha, concepto as description
from itau_debito where coalesce(ends_with(concepto, 'SALDO ANTERIOR') or ends_with(concepto, 'SALDO FINAL'), false)
union all
select 'bbva', 'blank_row', _sdc_filename, _sdc_batched_at, fecha, concepto from bbva_debito where fecha is null
union all
select bank_code, 'bad_date', _sdc_filename, _sdc_batched_at, fecha, description from raw_kept where d is null
union all
select bank_code, 'superseded', _sdc_filename, _sdc_batched_at, fecha, description from ranked where rn > 1
"""

LOAD_BRONZE_SQL = """
select 'itau_debito' as table_name, count(*)::bigint as row_count from itau_debito
where not coalesce(ends_with(concepto, 'SALDO ANTERIOR') or ends_with(concepto, 'SALDO FINAL'), false)
union all select 'scotia_debito', count(*)::bigint from scotia_debito
union all select 'bbva_debito', count(*)::bigint from bbva_debito where fecha is not null
"""

EXPORT_RAW_JSONL_SQL = """
select 'scotia_debito' as stream, count(*)::bigint as records from scotia_debito
union all select 'bbva_debito', count(*)::bigint from bbva_debito
union all select 'itau_debito', count(*)::bigint from itau_debito
"""

SELECT_CHANGED_FILES_SQL = """
select f.path, case when m.path is null then 'new' else 'modified' end as reason
from statement_files f
left join (select path, max(output_modified_at) as last_output from file_manifest group by path) m on f.path = m.path
where m.path is null or m.last_output < f.modification_time
"""

MONTHLY_IMBALANCE_ALL_BANKS_SQL = STANDARDIZED_SQL + """, per_month as (
  select bank_code, strftime(transaction_date, '%Y-%m') as ym, count(*)::bigint as transactions,
         sum(coalesce(debit_amount, 0)) as total_debit_all, sum(coalesce(credit_amount, 0)) as total_credit_all,
         coalesce(sum(case when movement_type = 'expense' then coalesce(debit_amount, 0) end), 0) as total_expense,
         coalesce(sum(case when movement_type = 'income' then coalesce(credit_amount, 0) end), 0) as total_income,
         coalesce(sum(case when movement_type = 'internal_transfer' then coalesce(debit_amount, 0) + coalesce(credit_amount, 0) end), 0)
             as internal_transfer_amt
  from silver group by bank_code, ym
  qualify row_number() over (partition by bank_code order by ym desc) <= 12
)
select ym, bank_code, transactions, total_debit_all, total_credit_all, total_expense, total_income,
       round(total_expense - total_income, 2) as net_flow, internal_transfer_amt,
       case when round(total_expense - total_income, 2) > 10000 then 'DEBIT'
            when round(total_expense - total_income, 2) < -10000 then 'CREDIT' else 'BALANCED' end as flag
from per_month
"""

FILE_LOAD_SUMMARY_SQL = """
with q as (""" + QUARANTINE_REJECTED_ROWS_SQL + """),
loaded as (
  select 'itau' as bank_code, _sdc_filename from itau_debito
  union all select 'scotia', _sdc_filename from scotia_debito
  union all select 'bbva', _sdc_filename from bbva_debito
), per_file as (
  select bank_code, _sdc_filename, count(*)::bigint as bronze_rows from loaded group by all
), held as (
  select bank_code, _sdc_filename, count_if(reason = 'balance_row')::bigint as balance_row,
         count_if(reason = 'blank_row')::bigint as blank_row, count_if(reason = 'bad_date')::bigint as bad_date,
         count_if(reason = 'superseded')::bigint as superseded
  from q group by all
)
select f.bank_code, f._sdc_filename, f.bronze_rows,
       f.bronze_rows - coalesce(h.balance_row + h.blank_row + h.bad_date + h.superseded, 0) as ledger_rows,
       coalesce(h.balance_row, 0) as balance_row, coalesce(h.blank_row, 0) as blank_row,
       coalesce(h.bad_date, 0) as bad_date, coalesce(h.superseded, 0) as superseded
from per_file f left join held h using (bank_code, _sdc_filename)
"""
