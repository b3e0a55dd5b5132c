"""Job market analysis: vacancies, employers, locations and salaries."""

from tablewright.plans.job_market.employers import (
    areas_without_vacancies,
    employer_city_breakdown,
    employer_reach,
    employers_at_ranks,
    employers_by_industry,
    employers_with_four_industries,
)
from tablewright.plans.job_market.pay import score_vacancy_pay, vacancy_pay_estimates
from tablewright.plans.job_market.vacancies import (
    best_paid_title_by_city,
    data_role_demand,
    data_role_skills,
    experience_demand_and_pay,
    job_market_overview,
    vacancy_schedule_mix,
    vacancy_top_areas,
    vacancy_top_titles,
)

__all__ = [
    "areas_without_vacancies",
    "best_paid_title_by_city",
    "data_role_demand",
    "data_role_skills",
    "employer_city_breakdown",
    "employer_reach",
    "employers_at_ranks",
    "employers_by_industry",
    "employers_with_four_industries",
    "experience_demand_and_pay",
    "job_market_overview",
    "score_vacancy_pay",
    "vacancy_pay_estimates",
    "vacancy_schedule_mix",
    "vacancy_top_areas",
    "vacancy_top_titles",
]
