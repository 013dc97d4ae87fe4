"""Jobs for insurer entity resolution, prediction, clustering and scoring."""
