"""Demand forecasting models: gradient-boosted trees and lightweight alternatives."""
