"""Ad hoc insights on selected tickers or the whole market, without a watchlist or request queue."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.insights import services, universe
from barmill.insights.contexts import build_watchlist_contexts
from barmill.insights.inference import Model
from barmill.insights.prompts import DEEP_DIVE, NO_OVERVIEW_MESSAGE, QUESTION
from barmill.operators.reports import RECENT_DAYS, peak_summary, filter_recent_days
from barmill.schemas import INPUT_SCHEMAS
from barmill.sources.watchlists import SINGLE_ID, create_single_watchlist


class Analyst:
    """Query a language model with the Gold rows for comma-separated ``tickers`` as context."""

    def __init__(self, gold: DataFrame, tickers: str, model: Model = Model()):
        self._spark = gold.sparkSession
        self._tickers = list(dict.fromkeys(tickers.split(",")))
        self._gold = gold.filter(F.col("ticker").isin(self._tickers))
        self._watchlist = create_single_watchlist(self._spark, tickers)
        self._model = model

    def summary(self) -> str:
        """Generate a market summary for the selected tickers."""
        (row,) = services.summarize_markets(self._context(), self._model).collect()
        return row.response

    def answer(self, question: str) -> str:
        """Answer a free-text question about the selected tickers."""
        requests_df = self._requests(
            {"kind": QUESTION, "watchlist_id": SINGLE_ID, "question": question}
        )
        (row,) = services.answer_questions(
            requests_df, self._context(), self._model
        ).collect()
        return row.response

    def deep_dives(self, as_of: date, days: int = RECENT_DAYS) -> dict[str, str]:
        """Map each ticker to an analysis of its recent history, or to a no-data message."""
        requests_df = self._requests(
            *({"kind": DEEP_DIVE, "ticker": ticker} for ticker in self._tickers)
        )
        analyses_df = services.analyze_tickers(
            requests_df, filter_recent_days(self._gold, as_of, days), self._model
        )
        return {
            row.ticker: row.message or row.response
            for row in sorted(analyses_df.collect())
        }

    def _context(self) -> DataFrame:
        return build_watchlist_contexts(self._watchlist, peak_summary(self._gold))

    def _requests(self, *requests: dict) -> DataFrame:
        rows = [
            {"request_id": index, **request} for index, request in enumerate(requests)
        ]
        return self._spark.createDataFrame(rows, INPUT_SCHEMAS["insight_requests"])


class MarketAnalyst:
    """Query a language model with every ticker in a Gold table as context."""

    def __init__(self, gold: DataFrame, model: Model = Model()):
        self._gold = gold
        self._model = model.with_replies_table(gold.sparkSession)

    def summary(self) -> str:
        """Generate a summary of the whole market."""
        summaries_df = universe.summarize_universe(self._gold, self._model)
        final_row = summaries_df.filter("is_final").first()
        return final_row.response if final_row else NO_OVERVIEW_MESSAGE

    def answer(self, question: str) -> str:
        """Answer a free-text question about the whole market."""
        return (
            universe.answer_about_universe(question, self._gold, self._model)
            .first()
            .response
        )
