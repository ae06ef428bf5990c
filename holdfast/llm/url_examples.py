"""Synthetic labelled URLs for bootstrapping a URL classifier until real labels are available."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession

from holdfast.runtime import create_small_df

# Site names and paths: gambling, pharmacy spam, adult, advertising, link spam, fraud and piracy.
BLOCKED_EXAMPLES = """
    lucky-casino/slots/bonus  casino-royal-jackpot/play  online-casino-bonus/spins
    big-win-slots/jackpot  poker-cash-win/tables  sports-bets/odds  best-bets-bonus/promo
    bet-and-win/roulette  free-spins-casino/claim  lotto-jackpot/bets  betting-odds/poker
    cheap-meds/pills/order  diet-pills-discount/buy  viagra-pharmacy/cheap  pills-no-rx/viagra
    discount-pharmacy-meds/rx  buy-steroids/pills  cheap-replica-watches/discount
    adult-cams/live  xxx-videos/adult  free-porn-tube/xxx  hot-sex-dating/adult
    escort-girls/sex  nude-cams/porn
    ads-server/click  click-track/redirect  banner-ads/track/pixel  popup-ads-network/serve
    ad-tracker/pixel  affiliate-click/track  tracking-ads/banner
    link-farm/backlinks  seo-backlinks-cheap/buy  bulk-mail-spam/lists  comment-spam-bot/seo
    content-farm-spam/spin  free-followers/bot  click-farm/traffic
    fast-cash-loans/payday  payday-loans/cash  crypto-giveaway/claim  win-free-prize/claim
    verify-account-login/prize  warez-crack/keygen  free-torrent-crack/warez
""".split()
# Site names and paths: news, reference, education, government, software, hobbies and commerce.
ALLOWED_EXAMPLES = """
    daily-news/world/politics  city-times/local/news  morning-post/opinion  sports-report/results
    weather-service/forecast  science-journal/articles  open-encyclopedia/wiki/history
    word-dictionary/entry  public-library/books  national-archive/records  art-museum/collection
    state-university/research  online-school/courses  math-lessons/algebra  language-forum/topics
    city-council/meetings  health-ministry/advice  general-hospital/patients  law-review/articles
    free-software/docs/guide  code-docs/reference  developer-blog/posts  data-portal/tables
    network-tools/server/manual  tech-review/phones  home-recipes/soup  garden-tips/spring
    family-farm/about  travel-guide/cities  music-magazine/live/videos  film-club/reviews
    track-and-field/results  chess-club/play  photo-stories/nature  book-shop/order
    bike-store/account  energy-company/about/contact  community-network/events
    job-board/lists  rail-traffic/times  best-books/reviews  history-blog/posts
    mail-help/login  open-research/papers
""".split()
# Reserved domains, assigned round-robin so that they do not leak the label.
_HOST_TEMPLATES = (
    "www.{}.example.com",
    "{}.example.net",
    "www.{}.example.org",
    "{}.example.com",
)


def generate_example_urls(spark: SparkSession) -> DataFrame:
    """Return the example URLs as a DataFrame with columns ``(url, blocked)``."""
    rows = []
    for sites, blocked in ((ALLOWED_EXAMPLES, False), (BLOCKED_EXAMPLES, True)):
        for site, host_template in zip(sites, cycle(_HOST_TEMPLATES)):
            name, path = site.split("/", 1)
            rows.append((f"https://{host_template.format(name)}/{path}", blocked))
    return create_small_df(spark, rows, "url string, blocked boolean")
